"""Test that streaming jobs converge to the same state despite out-of-order data, crashes and restarts."""

from datetime import datetime, timedelta
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from portal_lake.jobs.records import merge_changes, record_table, store_records
from portal_lake.operators.records import change_outcomes, filter_active_rows
from portal_lake.sources.inputs import INPUT_SCHEMAS
from portal_lake.streaming.changes import ChangeMergeJob
from portal_lake.streaming.descriptors import CatalogUpsertJob, SchemaRegistryJob
from portal_lake.streaming.job import StreamJob
from portal_lake.streaming.pages import PageIngestJob, RequestHealthJob
from portal_lake.streaming.stage import StageLoadJob
from portal_lake.streaming.steps import StepMonitorJob
from tests.helpers import (
    PORTAL,
    make_arrow_table,
    descriptor,
    make_df,
    make_dataset_lookup,
    write_files,
    make_api_page_row,
    collect_sorted_rows,
    dataset_table_path,
)


def at(minutes: int) -> datetime:
    return datetime(2024, 3, 10, 1) + timedelta(minutes=minutes)


def deliver_and_run(
    job: StreamJob, schema: str, rows: list, crash_first: bool = False
) -> None:
    """Write the rows to a new Parquet file in the inbox directory and run the job.

    If `crash_first` is set, fail between writing the batch and committing it, so the restart replays the batch.
    """
    with job.lake.folder.create(f"inbox/{uuid4()}.parquet") as file:
        pq.write_table(make_arrow_table(schema, rows), file)
    stream_df = job.lake.spark.readStream.schema(
        INPUT_SCHEMAS.get(schema, schema)
    ).parquet(job.lake.folder.uri("inbox"))
    original_store = job.store

    def store_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        original_store(batch_df, batch_id)
        raise RuntimeError("crashed before the commit")

    if crash_first:
        with patch.object(job, "store", store_and_crash), pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()


def test_page_ingest_overwrites_page_only_with_newer_response(lake):
    job = PageIngestJob(lake)
    deliver_and_run(
        job,
        "api_pages",
        [
            make_api_page_row(10 + offset, "d", offset, '[{"a":"1"},{"a":"2"}]')
            for offset in range(4)
        ],
    )
    second_batch = [
        make_api_page_row(1, "d", 0, '[{"a":"superseded"}]'),
        make_api_page_row(21, "d", 1, [["a"], ["3"]]),
        make_api_page_row(22, "d", 2, "[{"),
        make_api_page_row(23, "d", 3, "[]"),
        make_api_page_row(24, "d", 0, "[]", status=500),
    ]
    deliver_and_run(job, "api_pages", second_batch, crash_first=True)
    assert collect_sorted_rows(job.rows(), "page_offset", "row_no", "cells") == [
        (0, 1, ["1"]),
        (0, 2, ["2"]),
        (1, 1, ["3"]),
    ]


def test_request_health_deduplicates_requests_across_batches(spark, lake):
    def make_request_row(
        request_id: int, minutes: int, status: int | None, elapsed_ms: int
    ) -> dict:
        return make_api_page_row(request_id, "d", 0, "[]", status) | {
            "requested_at": at(minutes),
            "elapsed_ms": elapsed_ms,
        }

    job = RequestHealthJob(lake)
    first_batch = [
        make_request_row(1, 60, 200, 10),
        make_request_row(2, 24 * 60, 429, 5),
    ]
    deliver_and_run(job, "api_pages", first_batch)
    deliver_and_run(
        job,
        "api_pages",
        [
            *first_batch,
            make_request_row(3, 119, 200, 30),
            make_request_row(4, 61, None, 99),
        ],
        crash_first=True,
    )
    assert collect_sorted_rows(job.by_portal(make_df(spark, "datasets", []))) == [
        ("unlisted", at(60), 3, 2, 0, 1, 0, 20.0, 30),
        ("unlisted", at(24 * 60), 1, 0, 1, 0, 0, None, None),
    ]


def fetch(
    fetch_id: int, minutes: int, field_name: str, **descriptor_kwargs: object
) -> tuple:
    return (
        fetch_id,
        PORTAL,
        "d",
        at(minutes),
        descriptor("d", {field_name: "string"}, **descriptor_kwargs),
    )


def test_catalog_upsert_replaces_entire_entry_with_latest_fetch(lake):
    job = CatalogUpsertJob(lake)
    deliver_and_run(
        job,
        "descriptor_fetches",
        [fetch(1, 0, "a", description="old"), fetch(2, 20, "a", name="new")],
    )
    deliver_and_run(
        job,
        "descriptor_fetches",
        [fetch(3, 10, "a"), (4, PORTAL, "d", at(30), None)],
        crash_first=True,
    )
    assert collect_sorted_rows(
        job.table.read(), "fetch_id", "title", "description"
    ) == [(2, "new", None)]


def test_schema_registry_counts_late_fetches_and_ignores_duplicates(lake):
    job = SchemaRegistryJob(lake)
    deliver_and_run(job, "descriptor_fetches", [fetch(1, 10, "a"), fetch(2, 20, "b")])
    deliver_and_run(
        job,
        "descriptor_fetches",
        [fetch(2, 20, "b"), fetch(3, -99_999, "a")],
        crash_first=True,
    )
    assert collect_sorted_rows(job.schemas().drop("portal", "dataset_id")) == [
        ("a string", 2, at(-99_999), at(10), False),
        ("b string", 1, at(20), at(20), True),
    ]


def test_change_merge_ignores_stale_update_to_deleted_row(spark, lake):
    def make_change_row(
        change_id: int, row_id: int, minutes: int, record_json: str | None
    ) -> tuple:
        return (
            change_id,
            PORTAL,
            "d",
            row_id,
            record_json is None,
            at(minutes),
            at(99),
            record_json,
        )

    store_records(
        lake,
        make_df(
            spark,
            "portal_records",
            [(row_id, PORTAL, "d", at(10), "stored") for row_id in range(4)],
        ),
    )
    first_batch = [
        make_change_row(1, 0, 30, None),
        make_change_row(2, 1, 5, "too old"),
        make_change_row(3, 9, 0, "new"),
    ]
    second_batch = [
        make_change_row(4, 0, 20, "late"),
        make_change_row(5, 2, 10, "tied"),
    ]
    deliver_and_run(ChangeMergeJob(lake), "record_changes", first_batch)
    deliver_and_run(
        ChangeMergeJob(lake), "record_changes", second_batch, crash_first=True
    )

    merged_df = record_table(lake).read()
    expected_outcomes = [
        (0, "deleted", None),
        (1, "kept", "stored"),
        (2, "updated", "tied"),
        (9, "inserted", "new"),
    ]
    assert (
        collect_sorted_rows(
            change_outcomes(merged_df), "row_id", "outcome", "record_json"
        )
        == expected_outcomes
    )
    assert collect_sorted_rows(
        merge_changes(
            lake, make_df(spark, "record_changes", first_batch + second_batch)
        )
    ) == collect_sorted_rows(filter_active_rows(merged_df))


def test_stage_load_appends_each_file_exactly_once(spark, lake):
    def stage_and_load_files(files: dict[str, str], crash_first: bool = False) -> None:
        write_files(lake, files)
        notifications = [
            (object_key, len(content)) for object_key, content in files.items()
        ]
        deliver_and_run(
            job, "object_key string, size_bytes bigint", notifications, crash_first
        )

    job = StageLoadJob(
        lake, make_dataset_lookup(spark, descriptor("d", {"n": "bigint"}))
    )
    stage_and_load_files(
        {"stage/d/a.csv": "n\n1\n1\n", "stage/unlisted/a.csv": "n\n9\n"}
    )
    stage_and_load_files(
        {"stage/d/a.csv": "n\n1\n1\n", "stage/d/b.csv": "n\n2\nx\n"}, crash_first=True
    )
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [(1,), (1,), (2,)]
    assert collect_sorted_rows(job.quarantine(), "object_key", "record") == [
        ("stage/d/b.csv", ["x"])
    ]


def test_stage_load_discovers_new_files(spark, lake):
    job = StageLoadJob(
        lake, make_dataset_lookup(spark, descriptor("d", {"n": "bigint"}))
    )
    for index, filename in enumerate(["PART-000.csv", "odd +name %20.csv"]):
        write_files(
            lake,
            {f"stage/d/{filename}": f"n\n{index}\n", "stage/d/metadata.json": "{}"},
        )
        job.start(job.landed_files()).awaitTermination()
    assert collect_sorted_rows(lake.read(dataset_table_path("d"))) == [(0,), (1,)]


def test_step_monitor_rematches_end_event_when_start_arrives_late(lake):
    def make_log_rows(*events: tuple[int, str, int]) -> list[dict]:
        step_fields = {
            "portal": PORTAL,
            "dataset_id": "d",
            "step_name": "stage",
            "attempt": 1,
        }
        return [
            {
                **step_fields,
                "log_id": 1_000 * run_id + minutes,
                "run_id": run_id,
                "outcome": outcome,
                "logged_at": at(minutes),
            }
            for run_id, outcome, minutes in events
        ]

    job = StepMonitorJob(lake)
    deliver_and_run(
        job,
        "run_log",
        make_log_rows(
            (1, "succeeded", -30),
            (2, "failed", 20),
            (2, "started", 30),
            (2, "succeeded", 40),
        ),
    )
    deliver_and_run(
        job,
        "run_log",
        make_log_rows(
            (3, "started", 500), (3, "succeeded", 510), (4, "started", 9_000)
        ),
    )
    deliver_and_run(
        job,
        "run_log",
        make_log_rows((1, "started", -90), (2, "started", 10), (3, "started", 449)),
        crash_first=True,
    )
    assert collect_sorted_rows(
        job.attempts(), "run_id", "started_at", "outcome", "elapsed_ms"
    ) == [
        (1, at(-90), "succeeded", 3_600_000),
        (2, at(10), "failed", 600_000),
        (3, at(449), "stalled", None),
        (4, at(9_000), "stalled", None),
    ]
