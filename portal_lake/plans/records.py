"""Plans for incremental updates and column profiling of portal records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from portal_lake.jobs.records import merge_changes, store_records
from portal_lake.operators import keys, profiling, records, sketches
from portal_lake.plans.common import read_latest_descriptors, save_and_reload, open_lake
from portal_lake.sources.inputs import read_input


def incremental_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save the records, merge inserts, updates and deletes from the change feed, and read the result back."""
    lake = open_lake(spark, root)
    store_records(lake, _read_records(spark, data_dir))
    return merge_changes(lake, read_input(spark, data_dir, "record_changes"))


def record_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Save each row version with its validity interval (SCD Type 2), preserving history a full refresh would lose."""
    history = records.build_version_history(
        _read_records(spark, data_dir), read_input(spark, data_dir, "record_changes")
    )
    return save_and_reload(open_lake(spark, root), "history/records", history)


def records_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Return a snapshot of the records as of ``moment``, for reproducing an earlier analysis."""
    return records.snapshot_as_of(
        _read_records(spark, data_dir),
        read_input(spark, data_dir, "record_changes"),
        moment,
    )


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that publishing silently drops because the dataset's descriptor does not declare them."""
    return profiling.find_undeclared_fields(
        read_latest_descriptors(spark, data_dir), _read_records(spark, data_dir)
    )


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate inferred column types against all actual values and suggest overrides where a load would fail."""
    return profiling.check_type_conformance(
        read_latest_descriptors(spark, data_dir), _read_records(spark, data_dir)
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type for each field from all of its values."""
    return profiling.infer_types(_read_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field's completeness, cardinality, value range and longest value."""
    return profiling.profile_columns(_read_records(spark, data_dir))


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 20 most frequent values of each field, rebuilding the sample included in descriptors."""
    return profiling.top_values(_read_records(spark, data_dir))


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- and two-column candidate keys for each dataset, for stable pagination and merges."""
    return keys.find_candidate_keys(_read_records(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each field, per dataset and per portal."""
    return sketches.estimate_cardinalities(_read_records(spark, data_dir))


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for each column declared as numeric."""
    return sketches.estimate_quantiles(
        read_latest_descriptors(spark, data_dir), _read_records(spark, data_dir)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent values per field name across all datasets, such as placeholders and defaults."""
    return sketches.estimate_frequent_values(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "portal_records")
