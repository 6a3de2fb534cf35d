"""End-to-end ingestion tests, from a portal or recorded responses to a registered table."""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark import TaskContext

from portal_lake.jobs.catalog import catalog, open_table, rejected_entries, register
from portal_lake.jobs.ingest import (
    IngestError,
    build_dataset_list,
    ingest_dataset,
    ingest_from_portals,
    resume_responses,
)
from portal_lake.jobs.manifest import verify_tables
from portal_lake.jobs.publish import LENIENT
from portal_lake.jobs.resume import ResumableDownload
from portal_lake.jobs.run_log import run_log
from portal_lake.operators.catalog import ENTRY_COLUMNS, build_entries
from portal_lake.operators.descriptors import summarize_descriptors
from portal_lake.operators.runs import filter_successful_loads, restart_plan
from portal_lake.sources.folder import Folder
from portal_lake.sources.paging import Paging
from portal_lake.sources.portal import PortalClient, Response
from tests.fake_portal import TOKEN, FakePortal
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
TEXTS = [
    "",
    "NA",
    " padded ",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "日本😀",
]
RECORDS = [{"n": str(n), "text": text} for n, text in enumerate(TEXTS)]


@pytest.mark.parametrize("paging", [Paging(2, "json", 3), Paging(100, "csv", 1)])
def test_dataset_is_queryable_by_name_for_any_paging_config(spark, lake, paging):
    portal = FakePortal().publish(
        descriptor("1a-b", FIELDS), [*RECORDS, {"n": "1.5", "text": "quarantined"}]
    )
    table_df = ingest_dataset(lake, portal.client, PORTAL, "1a-b", paging)
    assert (
        collect_sorted_rows(table_df)
        == collect_sorted_rows(spark.sql("SELECT * FROM sdoh.`1a_b`"))
        == list(enumerate(TEXTS))
    )
    assert spark.catalog.getTable("sdoh.1a_b").description == "Title of 1a-b"


def test_ingest_isolates_dataset_failures_and_is_idempotent(spark, lake):
    metadata = {
        "description": "About",
        "license": {"name": "Open"},
        "publicationDate": 86_400,
    }
    portal = FakePortal(broken_offset=12).publish(
        descriptor("good", FIELDS, **metadata), RECORDS
    )
    portal.publish(descriptor("bad", FIELDS), [{"n": "x"}]).publish(
        descriptor("long", FIELDS), RECORDS * 2
    )
    datasets = build_dataset_list(spark, PORTAL, ["good", "bad", "long", "unknown"])

    def run_ingest() -> tuple:
        report = ingest_from_portals(
            lake, datasets, portal.client, Paging(4, readers=2)
        )
        entries = collect_sorted_rows(catalog(lake).read(), *ENTRY_COLUMNS)
        return (
            collect_sorted_rows(report, "dataset_id", "status"),
            entries,
            files_in(lake, "stage"),
        )

    statuses, entries, _ = first_result = run_ingest()
    assert statuses == [
        ("bad", "failed"),
        ("good", "loaded"),
        ("long", "incomplete"),
        ("unknown", "refused"),
    ]
    assert entries == [
        (
            "PublicHealth",
            "sdoh",
            "good",
            "Title of good",
            "About",
            dataset_table_path("good"),
            "Open",
            datetime(1970, 1, 2),
        )
    ]
    assert run_ingest() == first_result
    assert collect_sorted_rows(open_table(lake, "sdoh", "good")) == list(
        enumerate(TEXTS)
    )


def test_incremental_refresh_loads_only_new_updated_or_incomplete_datasets(spark, lake):
    past_timestamp, future_timestamp = 86_400, 10**11
    portal = FakePortal()
    for name, records in {
        "still": RECORDS,
        "updated": RECORDS,
        "mended": [{"n": "x"}],
    }.items():
        portal.publish(descriptor(name, FIELDS, rowsUpdatedAt=past_timestamp), records)
    datasets = build_dataset_list(spark, PORTAL, [*portal.records, "new"])

    ingest_from_portals(
        lake, datasets, portal.client, Paging(readers=2), only_changed=True
    )
    pending_restarts = collect_sorted_rows(
        restart_plan(run_log(lake)), "dataset_id", "resume_step", "last_error"
    )
    assert pending_restarts == [
        ("mended", "publish", "failed"),
        ("new", "describe", "refused"),
    ]

    for name, updated_at in {
        "updated": future_timestamp,
        "mended": past_timestamp,
        "new": past_timestamp,
    }.items():
        portal.publish(descriptor(name, FIELDS, rowsUpdatedAt=updated_at), RECORDS[:2])
    report = ingest_from_portals(
        lake, datasets, portal.client, Paging(readers=2), only_changed=True
    )
    assert collect_sorted_rows(report, "dataset_id", "status") == [
        ("mended", "loaded"),
        ("new", "loaded"),
        ("updated", "loaded"),
    ]
    logged_loads = collect_sorted_rows(
        filter_successful_loads(run_log(lake)), "dataset_id", "rows_done"
    )
    assert logged_loads == [
        ("mended", 2),
        ("new", 2),
        ("still", 9),
        ("updated", 2),
        ("updated", 9),
    ]
    assert restart_plan(run_log(lake)).isEmpty()


def test_table_properties_preserve_special_characters_in_metadata(spark, lake):
    description = "It's ${env:HOME} \\ :home \"quoted\"\n'); --"
    portal = FakePortal().publish(descriptor("d", FIELDS, description=description), [])
    assert ingest_dataset(lake, portal.client, PORTAL, "d").isEmpty()
    properties = dict(collect_sorted_rows(spark.sql("SHOW TBLPROPERTIES sdoh.d")))
    assert properties.pop("option.path") == lake.folder.uri(dataset_table_path("d"))
    assert properties == {
        "catalog_name": "PublicHealth",
        "description": description,
        "license_name": "Unknown",
    }


def test_ingest_dataset_raises_on_load_failure(lake):
    with pytest.raises(IngestError, match="refused"):
        ingest_dataset(lake, FakePortal().client, PORTAL, "unknown")


def test_rejects_table_name_registered_by_another_portal(lake):
    client = FakePortal().publish(descriptor("d", FIELDS), RECORDS).client
    ingest_dataset(lake, client, PORTAL, "d")
    with pytest.raises(IngestError, match="name_taken"):
        ingest_dataset(lake, client, "other.example", "d")
    assert collect_sorted_rows(catalog(lake).read(), "table_path") == [
        (dataset_table_path("d"),)
    ]
    assert collect_sorted_rows(
        restart_plan(run_log(lake)), "portal", "resume_step"
    ) == [("other.example", "register")]


def test_id_collision_across_portals_rejects_only_conflicting_datasets(spark, lake):
    portal = (
        FakePortal()
        .publish(descriptor("d", FIELDS), RECORDS)
        .publish(descriptor("e", FIELDS), RECORDS)
    )
    datasets = build_dataset_list(spark, PORTAL, ["d", "e"]).union(
        build_dataset_list(spark, "other.example", ["d"])
    )
    assert collect_sorted_rows(
        ingest_from_portals(lake, datasets, portal.client),
        "dataset_id",
        "portal",
        "status",
    ) == [
        ("d", PORTAL, "refused"),
        ("d", "other.example", "refused"),
        ("e", PORTAL, "loaded"),
    ]
    assert not lake.folder.exists("stage/d")


def test_invalid_page_during_download_preserves_existing_table(spark, lake):
    records = [{"n": str(n)} for n in range(40)]
    datasets = build_dataset_list(spark, PORTAL, ["d"])

    def run_ingest(content_type: str, **faults: object) -> list[tuple]:
        client = (
            FakePortal(**faults)
            .publish(descriptor("d", FIELDS), [*records, {"n": "x"}])
            .client
        )
        report = ingest_from_portals(
            lake, datasets, client, Paging(5, content_type, 2), LENIENT
        )
        return collect_sorted_rows(
            report, "status", "row_count", "files_rejected", "quarantined_rows"
        )

    assert run_ingest("json") == [("loaded", 40, 0, 1)]
    original_files = files_in(lake, dataset_table_path("d"))
    # Synthetic responses from a failing portal, all with HTTP status 200.
    for content_type, body in [
        ("json", b"[]"),
        ("csv", b""),
        ("csv", b"<html>\n<h1>Maintenance</h1>\n</html>"),
    ]:
        assert run_ingest(
            content_type, broken_offset=5, broken=Response(200, body)
        ) == [("incomplete", None, None, None)]
        assert files_in(lake, dataset_table_path("d")) == original_files


def test_register_preserves_existing_table_location(spark, lake):
    def make_entries(*portal_titles: tuple[str, str]):
        rows = [
            (portal, "d", descriptor("d", name=title))
            for portal, title in portal_titles
        ]
        return build_entries(
            summarize_descriptors(
                make_df(
                    spark, "portal string, dataset_id string, raw_json string", rows
                )
            )
        )

    columns = ("table_path", "title", "action")
    assert collect_sorted_rows(
        register(lake, make_entries(("c", "C"), ("b", "B"))), *columns
    ) == [("delta/b/d", "B", "inserted")]
    assert collect_sorted_rows(
        register(lake, make_entries(("a", "A"), ("b", None))), *columns
    ) == [("delta/b/d", None, "updated")]
    assert collect_sorted_rows(rejected_entries(lake).read(), "table_path") == [
        ("delta/a/d",)
    ]
    with pytest.raises(LookupError):
        open_table(lake, "sdoh", "unknown")


def test_restart_reuses_staged_pages_and_ignores_partial_files(spark, lake):
    def make_page(request_id: int, offset: int, text: str) -> dict:
        return make_api_page_row(
            request_id, "d", offset, [["n", "text"], [str(offset), text]]
        )

    datasets = make_dataset_lookup(spark, descriptor("d", FIELDS))
    initial_pages = [make_page(1, 0, "first"), make_page(2, 1, "superseded")]
    staged_df = ResumableDownload(lake, "today").stage(
        datasets, make_df(spark, "api_pages", initial_pages)
    )
    first_key = min(row.object_key for row in staged_df.collect())
    # Modify the staged file to verify that the restart reuses it instead of restaging the page.
    write_files(
        lake,
        {
            first_key: "n,text\n0,from the first run\n",
            f"{first_key}-cut.csv": 'n,text\n9,"cut',
        },
    )

    responses = make_df(
        spark,
        "api_pages",
        [*initial_pages, make_page(3, 1, "again"), make_page(4, 2, "last")],
    )
    report = resume_responses(ResumableDownload(lake, "today"), datasets, responses)
    assert collect_sorted_rows(report, "status", "pages_kept", "pages_added") == [
        ("loaded", 1, 2)
    ]
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [
        (0, "from the first run"),
        (1, "again"),
        (2, "last"),
    ]


def test_resumed_download_requests_only_missing_pages(spark, lake):
    def make_client(text: str, **faults: int) -> PortalClient:
        records = [{"n": str(n), "text": text} for n in range(20)]
        return FakePortal(**faults).publish(descriptor("d", FIELDS), records).client

    datasets = make_dataset_lookup(spark, descriptor("d", FIELDS))
    paging = Paging(2, readers=2)
    download = ResumableDownload(lake, "today")
    download.fetch(
        datasets, make_client("first", broken_offset=6), paging, pages_per_pass=2
    )
    assert download.staged(datasets).datasets.rows.isEmpty()

    ingest_from_portals(
        lake,
        build_dataset_list(spark, PORTAL, ["d"]),
        make_client("second"),
        paging,
        resume_as="today",
    )
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [
        (n, "second" if 6 <= n < 10 else "first") for n in range(20)
    ]


def test_completed_or_stale_download_is_not_resumed(spark, lake):
    def run_ingest(
        row_count: int, text: str, updated_at: int, **faults: int
    ) -> list[tuple]:
        records = [{"n": str(n), "text": text} for n in range(row_count)]
        portal = FakePortal(**faults).publish(
            descriptor("d", FIELDS, rowsUpdatedAt=updated_at), records
        )
        datasets = build_dataset_list(spark, PORTAL, ["d"])
        ingest_from_portals(
            lake, datasets, portal.client, Paging(5, readers=2), resume_as="daily"
        )
        return collect_sorted_rows(
            lake.read(dataset_table_path("d")).groupBy("text").count()
        )

    assert run_ingest(10, "first", updated_at=1) == [("first", 10)]
    assert set(files_in(lake, "stage/d")) == {
        "PART-000.csv",
        "PART-001.csv",
        "metadata.json",
    }
    assert run_ingest(30, "unfinished", updated_at=1, broken_offset=25) == [
        ("first", 10)
    ]
    assert run_ingest(30, "third", updated_at=2) == [("third", 30)]
    assert run_ingest(12, "fourth", updated_at=2) == [("fourth", 12)]


def crash_on_first_attempt() -> None:
    """Kill the worker process on a task's first attempt to simulate executor loss."""
    task_context = TaskContext.get()
    if task_context is not None and task_context.attemptNumber() == 0:
        os._exit(1)


class FailingFolder(Folder):
    def create(self, key: str):
        stream = super().create(key)
        crash_on_first_attempt()
        return stream

    def move(self, source: str, target: str) -> None:
        super().move(source, target)
        crash_on_first_attempt()


@dataclass
class FailingTransport:
    portal: FakePortal

    def __call__(
        self, url: str, headers: Mapping[str, str], timeout: float
    ) -> Response:
        crash_on_first_attempt()
        return self.portal(url, headers, timeout)


def test_task_retries_do_not_lose_or_duplicate_rows(spark, lake):
    portal = FakePortal().publish(descriptor("d", FIELDS), RECORDS)
    write_files(
        lake,
        {
            "stage/d/PART-999.csv": "n\n-1\n",
            f"{dataset_table_path('d')}/old.parquet": "old",
        },
    )
    lake.folder = FailingFolder(lake.folder.root)
    client = PortalClient(app_token=TOKEN, transport=FailingTransport(portal))
    assert collect_sorted_rows(
        ingest_dataset(lake, client, PORTAL, "d", Paging(2, readers=2))
    ) == list(enumerate(TEXTS))
    assert collect_sorted_rows(verify_tables(lake), "verdict") == [("intact",)]
