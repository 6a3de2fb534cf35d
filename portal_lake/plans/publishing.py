"""Plans that produce typed tables, from end-to-end ingestion to publishing staged files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.functions import naming
from portal_lake.functions.descriptor import declared_fields
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.times import utc_literal
from portal_lake.jobs import publish
from portal_lake.jobs.catalog import import_catalog
from portal_lake.jobs.editions import union_series
from portal_lake.jobs.ingest import ingest_responses, resume_responses
from portal_lake.jobs.locations import locate_tables
from portal_lake.jobs.manifest import files_by_table, verify_tables
from portal_lake.jobs.mirror import mirror
from portal_lake.jobs.resume import ResumableDownload
from portal_lake.operators.catalog import TABLE_KEY, get_latest_entries
from portal_lake.operators.editions import SERIES_KEY
from portal_lake.plans.common import (
    read_latest_descriptors,
    read_listed_datasets,
    filter_loaded,
    open_lake,
    open_staged_lake,
)
from portal_lake.sources.inputs import read_input
from portal_lake.sources.table_reader import scan_values

_TOTAL_COLUMNS = ("row_count", "null_cells")


def ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest each listed dataset's descriptor and pages into staged CSV files, a typed table and a catalog entry."""
    lake = open_lake(spark, root)
    import_catalog(lake, read_input(spark, data_dir, "catalog_records"))
    report = ingest_responses(
        lake,
        read_input(spark, data_dir, "datasets"),
        read_input(spark, data_dir, "api_pages"),
    )
    metadata_cols = ("title", "license_name", "pub_date")
    return report.select(
        "dataset_id",
        "status",
        *TABLE_KEY,
        "table_path",
        *metadata_cols,
        *_TOTAL_COLUMNS
    )


def ingest_resume(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    stopped_at: datetime = datetime(2024, 3, 30, 12),
) -> DataFrame:
    """Stage the pages requested before ``stopped_at``, then resume ingestion using only persisted state."""
    lake = open_lake(spark, root)
    datasets = read_listed_datasets(spark, data_dir)
    responses = read_input(spark, data_dir, "api_pages")
    ResumableDownload(lake, "latest").stage(
        datasets, responses.where(F.col("requested_at") < utc_literal(stopped_at))
    )
    report = resume_responses(
        ResumableDownload(lake, "latest"), datasets, responses
    ).where(F.col("status") != "refused")
    return report.select(
        "dataset_id", "status", "pages_kept", "pages_added", *_TOTAL_COLUMNS
    )


def mirror_portals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish every dataset from every portal as a separate typed table in a single run."""
    records = read_input(spark, data_dir, "portal_records")
    report = mirror(
        open_lake(spark, root), read_latest_descriptors(spark, data_dir), records
    )
    return report.select(
        *DATASET_KEY,
        "status",
        "table_path",
        "column_count",
        *_TOTAL_COLUMNS,
        "quarantined_rows"
    )


def stack_editions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Union each dataset's yearly editions into one table with a merged schema; return one row per column."""
    records = read_input(spark, data_dir, "portal_records")
    report = union_series(
        open_lake(spark, root), read_latest_descriptors(spark, data_dir), records
    )
    return report.select(
        *SERIES_KEY,
        "field_name",
        "spark_type",
        "editions",
        "row_count",
        "filled_values"
    )


def catalog_locations(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Mirror the portals, resolve each table's full URI, and find orphaned catalog entries and unregistered tables."""
    lake = open_lake(spark, root)
    mirror(
        lake,
        read_latest_descriptors(spark, data_dir),
        read_input(spark, data_dir, "portal_records"),
    )
    return locate_tables(
        lake, get_latest_entries(read_input(spark, data_dir, "catalog_records"))
    )


def publish_stage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish each listed dataset's staged files as one typed table; a failed dataset leaves existing data intact."""
    report = publish.publish_stage(
        open_staged_lake(spark, data_dir, root), read_listed_datasets(spark, data_dir)
    ).report
    validation_cols = ("files_used", "files_rejected", "ragged_rows", "bad_values")
    return report.select(
        "dataset_id", "status", *validation_cols, "table_path", *_TOTAL_COLUMNS
    )


def publish_with_overrides(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish with manual overrides for types inferred incorrectly from samples; return one row per column."""
    datasets = read_listed_datasets(spark, data_dir, apply_overrides=True)
    column_report = publish.column_report(
        publish.publish_stage(open_staged_lake(spark, data_dir, root), datasets)
    )
    inferred_types = F.inline(declared_fields(F.col("raw_json"))).alias(
        "field_name", "derived_type"
    )
    return column_report.join(
        datasets.rows.select("dataset_id", inferred_types), ["dataset_id", "field_name"]
    ).select(
        "dataset_id",
        "field_name",
        "derived_type",
        "stored_type",
        "bad_values",
        "status",
        "filled_values",
    )


def publish_with_widening(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish staged data, widening column types as needed so that only field count mismatches fail a dataset."""
    report = publish.publish_with_type_widening(
        open_staged_lake(spark, data_dir, root), read_listed_datasets(spark, data_dir)
    )
    widening_cols = F.col("widened.field_name").alias("widened_fields"), F.col(
        "widened.spark_type"
    ).alias("widened_types")
    return report.select("dataset_id", "status", *widening_cols, "row_count")


def stage_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish valid staged rows and quarantine the rest; return one row per validation error."""
    lake = open_staged_lake(spark, data_dir, root)
    datasets = read_listed_datasets(spark, data_dir)
    quarantined_df = publish.publish_stage(
        lake, datasets, publish.LENIENT
    ).quarantine.where(F.col("row_no") > 0)
    return quarantined_df.select(
        "dataset_id", "object_key", "row_no", F.inline("faults")
    )


def table_manifest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish staged data and list each table's data files from the stored manifest."""
    lake = open_staged_lake(spark, data_dir, root)
    publish.publish_stage(lake, read_listed_datasets(spark, data_dir))
    return files_by_table(lake).select(naming.dataset_of_table(), "*")


def table_verification(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish staged data and verify that the files in each table's folder exactly match the manifest."""
    lake = open_staged_lake(spark, data_dir, root)
    publish.publish_stage(lake, read_listed_datasets(spark, data_dir))
    return verify_tables(lake)


def table_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish staged data and read all tables back as one long-format DataFrame of typed values."""
    lake = open_staged_lake(spark, data_dir, root)
    tables = filter_loaded(
        publish.publish_stage(lake, read_listed_datasets(spark, data_dir)).report
    )
    return (
        scan_values(lake, tables.select("table_path"))
        .select(naming.dataset_of_table(), "*")
        .drop("table_path")
    )
