"""Backfill plans that replay an input table through a streaming job, with restarts, and return the result."""

from pyspark.sql import DataFrame, SparkSession

from portal_lake.jobs.records import record_table, store_records
from portal_lake.jobs.stage import list_stage
from portal_lake.operators.records import change_outcomes
from portal_lake.plans.common import read_listed_datasets, open_lake, open_staged_lake
from portal_lake.sources.inputs import read_input
from portal_lake.streaming.changes import ChangeMergeJob
from portal_lake.streaming.descriptors import CatalogUpsertJob, SchemaRegistryJob
from portal_lake.streaming.pages import PageIngestJob, RequestHealthJob
from portal_lake.streaming.stage import StageLoadJob
from portal_lake.streaming.steps import StepMonitorJob


def stream_page_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse responses into table rows as they arrive; return one row per non-empty page."""
    job = PageIngestJob(open_lake(spark, root))
    job.replay(read_input(spark, data_dir, "api_pages"))
    return job.page_totals()


def stream_stage_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load staged files into typed tables exactly once as file notifications arrive; return one row per file."""
    lake = open_staged_lake(spark, data_dir, root)
    job = StageLoadJob(lake, read_listed_datasets(spark, data_dir))
    job.replay(list_stage(lake))
    return job.files()


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert catalog entries for portal datasets from the stream of descriptor fetches."""
    job = CatalogUpsertJob(open_lake(spark, root))
    job.replay(read_input(spark, data_dir, "descriptor_fetches"))
    return job.table.read().drop("fetched_at")


def stream_change_apply(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge change events, including late and duplicate ones, into stored records; return one row per changed record."""
    lake = open_lake(spark, root)
    store_records(lake, read_input(spark, data_dir, "portal_records"))
    ChangeMergeJob(lake).replay(read_input(spark, data_dir, "record_changes"))
    return change_outcomes(record_table(lake).read())


def stream_request_health(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute hourly request volume, throttling, timeouts and latency for each portal."""
    job = RequestHealthJob(open_lake(spark, root))
    job.replay(read_input(spark, data_dir, "api_pages").drop("json_body", "csv_rows"))
    return job.by_portal(read_input(spark, data_dir, "datasets"))


def stream_schema_registry(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a registry of all schema versions of each dataset."""
    job = SchemaRegistryJob(open_lake(spark, root))
    job.replay(read_input(spark, data_dir, "descriptor_fetches"))
    return job.schemas()


def stream_step_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match the start and end events of each ingest step in the log stream and flag stalled steps."""
    job = StepMonitorJob(open_lake(spark, root))
    job.replay(read_input(spark, data_dir, "run_log"))
    return job.attempts()
