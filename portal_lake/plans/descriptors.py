"""Plans for portal metadata: dataset descriptors, schemas and lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.jobs.descriptors import save_descriptors
from portal_lake.operators import descriptors, lineage, overlap
from portal_lake.plans.common import read_latest_descriptors, save_and_reload, open_lake
from portal_lake.sources.inputs import read_input


def descriptor_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest descriptor of each dataset, skipping failed and stale responses."""
    return descriptors.scan_fetches(read_input(spark, data_dir, "descriptor_fetches"))


def descriptor_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetched descriptor for loading and report its first validation error, if any."""
    return descriptors.validate_fetches(
        read_input(spark, data_dir, "descriptor_fetches")
    )


def descriptor_save(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the latest descriptors unchanged and read them back."""
    saved_df = save_descriptors(
        open_lake(spark, root), read_latest_descriptors(spark, data_dir)
    )
    return saved_df.withColumn("size_bytes", F.octet_length("raw_json").cast("bigint"))


def descriptor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, license, publication time, table name and locations of each dataset."""
    return descriptors.summarize_descriptors(
        read_latest_descriptors(spark, data_dir).select(*DATASET_KEY, "raw_json")
    )


def descriptor_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level fields of each descriptor, including those unused during ingestion."""
    return descriptors.top_level_fields(read_latest_descriptors(spark, data_dir))


def descriptor_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save every version of each dataset's metadata with its validity interval (SCD Type 2)."""
    history = descriptors.label_history(
        read_input(spark, data_dir, "descriptor_fetches")
    )
    return save_and_reload(open_lake(spark, root), "history/descriptors", history)


def integer_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag numeric columns that contain only integers, based on the portal's sample values."""
    is_integer = (F.col("spark_type") == "bigint").alias("is_integer")
    return (
        descriptors.column_types(read_latest_descriptors(spark, data_dir))
        .where(F.col("source_type") == "number")
        .select(*DATASET_KEY, "ordinal", "field_name", "sample_size", is_integer)
    )


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the storage type and SQL type name of each declared column."""
    return descriptors.column_types(read_latest_descriptors(spark, data_dir)).drop(
        "sample_size"
    )


def dataset_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's ordered schema and the SQL casts that produce it."""
    return descriptors.dataset_schemas(read_latest_descriptors(spark, data_dir))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between consecutive descriptors of a dataset."""
    return descriptors.detect_schema_changes(
        read_input(spark, data_dir, "descriptor_fetches")
    )


def similar_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of datasets with near-identical schemas that could be loaded into one table."""
    return overlap.find_similar_schemas(read_latest_descriptors(spark, data_dir))


def update_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's update frequency and next update time, for scheduling refreshes."""
    return descriptors.update_cadence(read_input(spark, data_dir, "descriptor_fetches"))


def view_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each derived view to its root dataset."""
    return lineage.view_lineage(read_latest_descriptors(spark, data_dir))


def refresh_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets and derived views made stale by row changes."""
    return lineage.refresh_impact(
        read_latest_descriptors(spark, data_dir),
        read_input(spark, data_dir, "record_changes"),
    )


def dataset_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group views, mirrors and editions into families so that related datasets are ingested together."""
    return lineage.dataset_families(read_latest_descriptors(spark, data_dir))
