"""Tests for published lake tables from the perspective of downstream readers."""

import io
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from portal_lake.jobs.manifest import manifest, verify_tables
from portal_lake.jobs.mirror import mirror
from portal_lake.jobs.publish import (
    LENIENT,
    STRICT,
    PublishOptions,
    publish_stage,
    publish_with_type_widening,
)
from portal_lake.plans.publishing import table_manifest
from portal_lake.sources import delta
from portal_lake.sources.table_writer import TableLayout
from tests.helpers import (
    PORTAL,
    descriptor,
    files_in,
    make_df,
    make_dataset_lookup,
    write_files,
    collect_sorted_rows,
    dataset_table_path,
)

FIELDS = {
    "s": "string",
    "n": "bigint",
    "t": "timestamp_ntz",
    "x": "double",
    "m": "bigint",
    "f": "boolean",
}
NUMERIC_FIELDS = {"n": "bigint"}


def test_columns_are_resolved_by_name_and_stored_in_schema_order(spark, lake):
    write_files(
        lake,
        {
            "stage/d/PART-000.csv": "s,n,t,x,m,f\nNA,9007199254740993,2024-03-10 02:30:00.5,1e3,2,TRUE\n,,,,,\n",
            "stage/d/PART-001.csv": "m,extra,n\n4,dropped,3\n",
            "stage/d/metadata.json": "{}",
        },
    )
    publish_stage(
        lake,
        make_dataset_lookup(
            spark, descriptor("d", FIELDS), descriptor("empty", FIELDS)
        ),
    )
    table_df = lake.read(dataset_table_path("d"))
    empty_df = lake.read(dataset_table_path("empty"))
    assert table_df.dtypes == empty_df.dtypes == list(FIELDS.items())
    assert empty_df.isEmpty()
    assert collect_sorted_rows(table_df) == [
        (None, 3, None, None, 4, None),
        ("", None, None, None, None, None),
        ("NA", 2**53 + 1, datetime(2024, 3, 10, 2, 30, 0, 500_000), 1000.0, 2, True),
    ]


def test_refresh_overwrites_rows_and_schema_only_on_success(spark, lake):
    write_files(
        lake,
        {
            f"stage/{name}/PART-000.csv": "s\nold\n"
            for name in ("good", "bad", "ragged")
        },
    )
    publish_stage(
        lake,
        make_dataset_lookup(
            spark,
            *(descriptor(name, {"s": "string"}) for name in ("good", "bad", "ragged")),
        ),
    )
    files_before = {
        name: files_in(lake, dataset_table_path(name)) for name in ("bad", "ragged")
    }

    csv_by_dataset = {"good": "n\n1\n", "bad": "n\n1\n1.5\n", "ragged": "n\n1\n2,3\n"}
    write_files(
        lake,
        {f"stage/{name}/PART-000.csv": text for name, text in csv_by_dataset.items()},
    )
    report = publish_stage(
        lake,
        make_dataset_lookup(
            spark, *(descriptor(name, NUMERIC_FIELDS) for name in csv_by_dataset)
        ),
    ).report

    assert collect_sorted_rows(report, "dataset_id", "status") == [
        ("bad", "failed"),
        ("good", "loaded"),
        ("ragged", "failed"),
    ]
    assert lake.read(dataset_table_path("good")).toArrow().to_pylist() == [{"n": 1}]
    assert {
        name: files_in(lake, dataset_table_path(name)) for name in files_before
    } == files_before
    assert collect_sorted_rows(verify_tables(lake), "verdict") == [("intact",)] * 3


def test_quarantine_preserves_invalid_records_and_lists_rejected_files(spark, lake):
    files = {
        "a.csv": "n,s\n1,kept\nx,bad\n3\n",
        "b.csv": b"\xff\xfe",
        "c.csv": "<html>",
    }
    write_files(lake, {f"stage/d/{name}": content for name, content in files.items()})
    quarantine = publish_stage(
        lake, make_dataset_lookup(spark, descriptor("d", NUMERIC_FIELDS)), LENIENT
    ).quarantine
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [(1,)]
    assert collect_sorted_rows(
        quarantine.select("object_key", "row_no", "record", "faults.reason")
    ) == [
        ("stage/d/a.csv", 2, ["x", "bad"], ["bad_value"]),
        ("stage/d/a.csv", 3, ["3"], ["ragged"]),
        ("stage/d/b.csv", 0, None, ["not_utf8"]),
        ("stage/d/c.csv", 0, None, ["no_declared_column"]),
    ]


def test_type_widening_preserves_all_rows(spark, lake):
    write_files(lake, {"stage/d/PART-000.csv": "a,b,c\n1,1,1\n1.5,<5,2\n"})
    publish_with_type_widening(
        lake,
        make_dataset_lookup(spark, descriptor("d", dict.fromkeys("abc", "bigint"))),
    )
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [
        (1.0, "1", 1),
        (1.5, "<5", 2),
    ]


def test_row_groups_span_pages_up_to_max_size_and_footers_include_title(spark, lake):
    pages = {
        f"stage/d/PART-{page:03d}.csv": "n\n" + f"{page}\n" * 7 for page in range(40)
    }
    write_files(lake, pages)
    publish_stage(
        lake,
        make_dataset_lookup(spark, descriptor("d", NUMERIC_FIELDS)),
        PublishOptions(layout=TableLayout(10, 10)),
    )
    footers = [
        pq.read_metadata(io.BytesIO(content))
        for content in files_in(lake, dataset_table_path("d")).values()
    ]
    assert sum(footer.num_rows for footer in footers) == 280
    for footer in footers:
        *full_group_sizes, last_group_size = (
            footer.row_group(group).num_rows for group in range(footer.num_row_groups)
        )
        assert set(full_group_sizes) == {10} and last_group_size <= 10
        assert (footer.metadata[b"table_name"], footer.metadata[b"title"]) == (
            b"d",
            b"Title of d",
        )


@pytest.mark.parametrize(("pages", "file_bytes"), [(40, 10**9), (46, 10**9), (130, 1)])
def test_row_groups_meet_minimum_size(spark, lake, pages, file_bytes):
    write_files(
        lake,
        {
            f"stage/d/PART-{page:03d}.csv": "n\n" + f"{page}\n" * 50
            for page in range(pages)
        },
    )
    options = PublishOptions(layout=TableLayout(1_000, 2_000, file_bytes))
    report = publish_stage(
        lake, make_dataset_lookup(spark, descriptor("d", NUMERIC_FIELDS)), options
    ).report
    footers = [
        pq.read_metadata(io.BytesIO(content))
        for content in files_in(lake, dataset_table_path("d")).values()
    ]
    group_sizes = [
        footer.row_group(group).num_rows
        for footer in footers
        for group in range(footer.num_row_groups)
    ]
    assert (
        1_000 <= min(group_sizes)
        and max(group_sizes) <= 2_000
        and all(footer.num_rows for footer in footers)
    )
    assert (
        collect_sorted_rows(report, "row_count")
        == [(sum(group_sizes),)]
        == [(50 * pages,)]
    )


def test_delta_writes_are_delegated_to_connector(spark, lake, monkeypatch):
    write_files(
        lake, {"stage/d/PART-000.csv": "n\n1\n2\n", "stage/bad/PART-000.csv": "n\nx\n"}
    )
    datasets = make_dataset_lookup(
        spark, descriptor("d", NUMERIC_FIELDS), descriptor("bad", NUMERIC_FIELDS)
    )
    with pytest.raises(ValueError, match="Delta Lake connector"):
        publish_stage(lake, datasets, PublishOptions(table_format="delta"))

    commits = []
    monkeypatch.setattr(delta, "require_connector", lambda spark: None)
    monkeypatch.setattr(
        delta,
        "overwrite_delta_table",
        lambda _, df, *args: commits.append((collect_sorted_rows(df), *args)),
    )
    publish_stage(lake, datasets, PublishOptions(table_format="delta"))
    assert commits == [([(1,), (2,)], dataset_table_path("d"), "Title of d")]


def test_manifest_matches_files_on_disk(spark, lake, awkward_dir):
    tables = table_manifest(spark, str(awkward_dir), lake.folder.root).collect()
    assert {table.table_path for table in tables} == {
        f"delta/{path.rpartition('/')[0]}" for path in files_in(lake, "delta")
    }
    for table in tables:
        files = files_in(lake, table.table_path)
        assert (table.file_names, table.file_count) == (sorted(files), len(files))
        assert table.total_bytes == sum(map(len, files.values()))
        assert table.row_count == lake.read(table.table_path).count()


def test_verification_detects_missing_resized_and_orphan_files(spark, lake):
    names = ("fine", "missing", "resized", "stray")
    publish_stage(
        lake,
        make_dataset_lookup(
            spark, *(descriptor(name, NUMERIC_FIELDS) for name in names)
        ),
    )
    object_keys = {
        entry.table_path: f"{entry.table_path}/{entry.file_name}"
        for entry in manifest(lake).read().collect()
    }
    lake.folder.move(
        object_keys[dataset_table_path("missing")],
        f"{dataset_table_path('stray')}/copy.parquet",
    )
    write_files(
        lake,
        {
            object_keys[dataset_table_path("resized")]: "cut",
            f"{dataset_table_path('fine')}/_SUCCESS": "",
        },
    )
    assert collect_sorted_rows(verify_tables(lake).drop("row_count")) == [
        (dataset_table_path("fine"), 0, 0, 0, "intact"),
        (dataset_table_path("missing"), 1, 0, 0, "damaged"),
        (dataset_table_path("resized"), 0, 1, 0, "damaged"),
        (dataset_table_path("stray"), 0, 0, 1, "damaged"),
    ]


def run_mirror(
    lake,
    schemas: dict[str, dict],
    records: list[tuple[str, str | None]],
    options=LENIENT,
):
    descriptors = [
        (PORTAL, name, descriptor(name, fields)) for name, fields in schemas.items()
    ]
    rows = [
        (row_id, PORTAL, name, datetime(2024, 1, 1), record_json)
        for row_id, (name, record_json) in enumerate(records)
    ]
    return mirror(
        lake,
        make_df(
            lake.spark, "portal string, dataset_id string, raw_json string", descriptors
        ),
        make_df(lake.spark, "portal_records", rows * 2),
        options,
    )


def test_mirror_applies_per_dataset_schemas_and_splits_large_datasets(
    lake, as_if_large
):
    schemas = {
        "large": NUMERIC_FIELDS,
        "mixed": {"f": "boolean", "s": "string", "n": "double"},
        "empty": FIELDS,
    }
    records = [("large", f'{{"n":"{n}"}}') for n in range(12_000)]
    records += [
        ("mixed", record_json)
        for record_json in (
            '{"n":"2","s":{"k":[1]},"f":true}',
            "{}",
            '{"n":"x"}',
            "[",
            None,
        )
    ]
    report = run_mirror(lake, schemas, records)

    assert collect_sorted_rows(report, "dataset_id", "quarantined_rows") == [
        ("empty", 0),
        ("large", 0),
        ("mixed", 3),
    ]
    assert {
        name: dict(lake.read(dataset_table_path(name)).dtypes) for name in schemas
    } == schemas
    assert collect_sorted_rows(lake.read(dataset_table_path("large"))) == [
        (n,) for n in range(12_000)
    ]
    assert collect_sorted_rows(lake.read(dataset_table_path("mixed"))) == [
        (None, None, None),
        (True, '{"k":[1]}', 2.0),
    ]
    assert manifest(lake).read().agg(F.max("row_count")).first()[0] < 6_000


def test_strict_mirror_preserves_existing_table_on_invalid_record(lake):
    run_mirror(lake, {"d": NUMERIC_FIELDS}, [("d", '{"n":"1"}')])
    report = run_mirror(
        lake, {"d": NUMERIC_FIELDS}, [("d", '{"n":"2"}'), ("d", '{"n":"x"}')], STRICT
    )
    assert collect_sorted_rows(report, "status", "row_count") == [("failed", None)]
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [(1,)]
