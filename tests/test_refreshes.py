"""Tests for jobs that run after a refresh or failed download: repair, rollback, retention and table discovery."""

import json
from datetime import datetime
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from portal_lake.jobs.catalog import register
from portal_lake.jobs.editions import union_series
from portal_lake.jobs.locations import locate_tables
from portal_lake.jobs.manifest import verify_tables
from portal_lake.jobs.publish import publish_stage
from portal_lake.jobs.repair import repair_downloads
from portal_lake.jobs.retention import plan_retention
from portal_lake.jobs.undo import rollback_refresh
from portal_lake.operators.catalog import ENTRY_COLUMNS
from portal_lake.plans.refreshes import retention_plan
from portal_lake.sources.lake import Lake
from portal_lake.sources.paging import Paging
from portal_lake.sources.versioned import SnapshotTable
from tests.fake_portal import FakePortal
from tests.helpers import (
    PORTAL,
    descriptor,
    files_in,
    make_df,
    make_dataset_lookup,
    write_files,
    make_api_page_row,
    collect_sorted_rows,
    dataset_table_path,
)

FIELDS = {"n": "bigint", "text": "string"}


def page(*numbers: int) -> str:
    return json.dumps([{"n": str(n), "text": "kept"} for n in numbers])


def publish(lake: Lake, fields: dict[str, str], csv_by_dataset: dict[str, str]) -> None:
    write_files(
        lake,
        {f"stage/{name}/PART-000.csv": text for name, text in csv_by_dataset.items()},
    )
    publish_stage(
        lake,
        make_dataset_lookup(
            lake.spark, *(descriptor(name, fields) for name in csv_by_dataset)
        ),
    )


def make_catalog_entry(table_name: str, table_path: str) -> dict:
    return {
        "catalog_name": "c",
        "schema_name": "s",
        "table_name": table_name,
        "table_path": table_path,
    }


@pytest.mark.parametrize("paging", [Paging(2, readers=3), Paging(100, "csv", 1)])
def test_repair_fetches_only_missing_rows(spark, lake, paging):
    portal = FakePortal()
    for name, row_count in {"holed": 14, "never-asked": 2, "shrunk": 1}.items():
        portal.publish(
            descriptor(name, FIELDS),
            [{"n": str(n), "text": "new"} for n in range(row_count)],
        )
    responses = [
        make_api_page_row(1, "holed", 0, None, status=503),
        make_api_page_row(2, "holed", 2, page(2, 3, 4)),
        make_api_page_row(3, "holed", 3, page(3)),
        make_api_page_row(4, "holed", 5, "[{"),
        make_api_page_row(5, "holed", 8, page(8)),
        make_api_page_row(6, "holed", 9, page()),
        make_api_page_row(7, "shrunk", 3, page(3)),
    ]
    datasets = make_dataset_lookup(
        spark, *portal.descriptors.values(), descriptor("no-columns")
    )
    report = repair_downloads(
        lake, datasets, make_df(spark, "api_pages", responses), portal.client, paging
    )
    assert collect_sorted_rows(
        report,
        "dataset_id",
        "status",
        "rows_kept",
        "rows_missed",
        "added_chars",
        "row_count",
    ) == [
        ("holed", "loaded", 5, 10, 44, 15),
        ("never-asked", "loaded", 0, 2, 8, 2),
        ("no-columns", "refused", None, None, None, None),
        ("shrunk", "incomplete", 1, 1, None, None),
    ]
    assert collect_sorted_rows(
        lake.read(dataset_table_path("holed")).where("text = 'kept'"), "n"
    ) == [(2,), (3,), (3,), (4,), (8,)]
    assert lake.folder.exists("stage/holed/metadata.json") and not lake.folder.exists(
        "stage/shrunk"
    )


def test_rollback_restores_tables_replaced_by_last_refresh_and_is_idempotent(
    spark, any_lake
):
    publish(
        any_lake,
        {"s": "string"},
        {"replaced": "s\nold\nold\n", "emptied": "s\n", "kept": "s\nold\n"},
    )
    expected_files = {
        name: files_in(any_lake, dataset_table_path(name))
        for name in ("replaced", "emptied", "kept")
    }
    csv_by_dataset = {
        "replaced": "n\n1\n",
        "emptied": "n\n1\n2\n",
        "kept": "n\nx\n",
        "new": "n\n1\n",
    }
    publish(any_lake, {"n": "bigint"}, csv_by_dataset)
    expected_files["new"] = files_in(any_lake, dataset_table_path("new"))
    datasets = make_df(
        spark,
        "portal string, dataset_id string",
        [(PORTAL, name) for name in [*expected_files, "none", "../x"]],
    )

    assert collect_sorted_rows(
        rollback_refresh(any_lake, datasets).drop("table_path")
    ) == [
        ("emptied", "restored", 2),
        ("kept", "not_refreshed", None),
        ("new", "no_earlier", None),
        ("replaced", "restored", 1),
    ]
    assert rollback_refresh(any_lake, datasets).where("outcome = 'restored'").isEmpty()
    assert {
        name: files_in(any_lake, dataset_table_path(name)) for name in expected_files
    } == expected_files
    assert collect_sorted_rows(verify_tables(any_lake), "verdict") == [("intact",)] * 4


def test_retention_plan_lists_all_versions_without_deleting(spark, lake, tables):
    files = {
        "stage/both/metadata.json": descriptor("both", FIELDS),
        "stage/both/PART-000.csv": "n\n1\n2\n3\n",
        "stage/both/notes/.empty": "",
        "stage/failing/metadata.json": descriptor("failing", FIELDS),
        "stage/unlisted/PART-000.csv": "n\n1\n",
    }
    names = ("both", "failing", "late")
    data_dir = tables(
        datasets=[
            {"dataset_id": name, "portal": PORTAL, "raw_json": descriptor(name, FIELDS)}
            for name in names
        ],
        stage_files=[
            (key, datetime(2024, 1, 1), text.encode()) for key, text in files.items()
        ],
        api_pages=[
            make_api_page_row(n, names[n], 0, body)
            for n, body in enumerate([page(1), '[{"n":"x"}]', "[]"])
        ],
    )
    plan = retention_plan(spark, data_dir, lake.folder.root).toArrow()
    assert collect_sorted_rows(plan.drop_columns(["folder", "total_bytes"])) == [
        ("both", "stage", 1, "delete", 3, None),
        ("both", "stage", 2, "keep", 2, None),
        ("both", "table", 1, "delete", None, 3),
        ("both", "table", 2, "keep", None, 1),
        ("failing", "stage", 1, "delete", 1, None),
        ("failing", "stage", 2, "keep", 2, None),
        ("failing", "table", 1, "keep", None, 0),
        ("late", "stage", 2, "keep", 1, None),
        ("late", "table", 2, "keep", None, 0),
    ]
    for folder, total_bytes in collect_sorted_rows(plan, "folder", "total_bytes"):
        assert total_bytes == sum(map(len, files_in(lake, folder).values()))
    superseded = SnapshotTable(
        lake, "reports/superseded_folders", "folder string"
    ).read()
    assert collect_sorted_rows(superseded) == [
        ("last_refresh/00000001-full",),
        ("manifest/00000001-full",),
    ]


def test_retired_version_is_retained_if_latest_or_referenced_by_catalog(spark, lake):
    for folder in (
        "retired/1/delta/p/gone",
        "retired/2/delta/p/gone",
        "retired/1/delta/p/d",
        "delta/p/d",
    ):
        spark.range(1).write.parquet(lake.folder.uri(folder))
    register(
        lake,
        make_df(
            spark,
            "catalog_records",
            [make_catalog_entry("pinned", "retired/1/delta/p/d")],
        ).select(*ENTRY_COLUMNS),
    )
    assert collect_sorted_rows(
        plan_retention(lake).where("action = 'delete'"), "folder"
    ) == [("retired/1/delta/p/gone",)]


def test_locate_tables_returns_uris_readable_by_other_engines(spark, tmp_path):
    lake = Lake(spark, tmp_path / "my lake")
    for folder, num_rows in {
        "delta/p/d": 3,
        "delta/q +é%20/empty": 0,
        "retired/1/delta/p/old": 1,
    }.items():
        spark.range(num_rows).write.parquet(lake.folder.uri(folder))
    entries = [
        make_catalog_entry("b", "delta/p/d"),
        make_catalog_entry("B", "delta/p/d"),
        make_catalog_entry("lost", "delta/p/D"),
        make_catalog_entry("odd", "../.."),
    ]
    locations = locate_tables(
        lake, make_df(spark, "catalog_records", entries)
    ).toArrow()
    assert collect_sorted_rows(locations.drop_columns("table_uri")) == [
        ("../..", ["c.s.odd"], "dangling", None, None),
        ("delta/p/D", ["c.s.lost"], "dangling", None, None),
        ("delta/p/d", ["c.s.B", "c.s.b"], "ready", 1, 3),
        ("delta/q +é%20/empty", [], "unregistered", 1, 0),
    ]
    for table_path, uri, row_count in collect_sorted_rows(
        locations.drop_null(), "table_path", "table_uri", "row_count"
    ):
        assert uri == (tmp_path / "my lake" / table_path).as_uri()
        assert pq.read_table(unquote(uri).removeprefix("file://")).num_rows == row_count


def test_union_series_merges_edition_schemas_and_adds_lineage_columns(spark, lake):
    editions = {
        "a": (
            "Trees 2020",
            {"Height": "bigint", "code": "bigint", "_dataset_id": "string"},
        ),
        "b": ("Trees", {"height": "double", "code": "boolean"}),
        "c": ("Trees  2021", {"height": "double"}),
        "d": (2020, {"n": "bigint"}),
        "e": (2020, {"n": "bigint"}),
    }
    descriptors = [
        (PORTAL, name, descriptor(name, fields, name=title))
        for name, (title, fields) in editions.items()
    ]
    json_records = [
        ("a", '{"Height":"1.5","code":"x"}'),
        ("a", '{"Height":"x"}'),
        ("b", '{"Height":"9","_dataset_id":"z"}'),
    ]
    records = [
        (row_id, PORTAL, name, datetime(2024, 1, 1), record_json)
        for row_id, (name, record_json) in enumerate(json_records)
    ]
    report = union_series(
        lake,
        make_df(
            spark, "portal string, dataset_id string, raw_json string", descriptors
        ),
        make_df(spark, "portal_records", records * 2),
    )
    assert collect_sorted_rows(
        report,
        "series_title",
        "field_name",
        "spark_type",
        "editions",
        "row_count",
        "filled_values",
    ) == [
        ("Trees", "_dataset_id", "string", 1, 2, 0),
        ("Trees", "code", "string", 2, 2, 1),
        ("Trees", "height", "double", 2, 2, 1),
    ]
    table_df = lake.read(report.first().table_path)
    expected = [("a", 2020, 1.5, "x"), ("b", None, None, None)]
    assert (
        collect_sorted_rows(
            table_df, "__dataset_id", "__edition_year", "height", "code"
        )
        == expected
    )
