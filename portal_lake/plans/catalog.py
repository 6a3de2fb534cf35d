"""Plans for catalog registration, run log reporting and refresh planning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.jobs.catalog import import_catalog, register
from portal_lake.models.categories import category_accuracy, suggest_categories
from portal_lake.models.regression import fit_download_times
from portal_lake.operators import catalog, runs
from portal_lake.plans.common import read_latest_descriptors, save_and_reload, open_lake
from portal_lake.plans.descriptors import descriptor_summary
from portal_lake.sources.inputs import read_input
from portal_lake.workspace import materialize


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog entry for each published dataset."""
    published_keys = (
        runs.filter_successful_loads(read_input(spark, data_dir, "run_log"))
        .select(*DATASET_KEY)
        .distinct()
    )
    return catalog.build_entries(
        descriptor_summary(spark, data_dir).join(published_keys, list(DATASET_KEY))
    )


def catalog_register(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert entries for published datasets into the existing catalog, keeping one per table name."""
    lake = open_lake(spark, root)
    import_catalog(lake, read_input(spark, data_dir, "catalog_records"))
    return register(lake, materialize(catalog_entries(spark, data_dir)))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog entries as current, outdated or orphaned (no matching portal dataset)."""
    return catalog.detect_drift(
        read_input(spark, data_dir, "catalog_records"),
        descriptor_summary(spark, data_dir),
    )


def catalog_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find table names that previous runs registered for more than one location."""
    return catalog.find_name_collisions(read_input(spark, data_dir, "catalog_records"))


def catalog_search(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = ("water", "quality", "inspection"),
) -> DataFrame:
    """Return the 50 datasets across all portals whose title and description best match ``keywords``."""
    return catalog.search(descriptor_summary(spark, data_dir), keywords)


def license_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count datasets and missing metadata by portal and license, with subtotals."""
    return catalog.license_rollup(descriptor_summary(spark, data_dir))


def category_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train on labeled datasets, predict a category for every dataset, and write an accuracy report to the lake."""
    lake = open_lake(spark, root)
    predictions = save_and_reload(
        lake,
        "models/categories",
        suggest_categories(read_latest_descriptors(spark, data_dir)),
    )
    save_and_reload(lake, "reports/category_accuracy", category_accuracy(predictions))
    return predictions


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the metadata, locations and latest row count of each ingested dataset."""
    return runs.ingest_report(
        read_input(spark, data_dir, "run_log"), descriptor_summary(spark, data_dir)
    )


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which datasets need an initial load or a reload."""
    return runs.refresh_plan(
        read_latest_descriptors(spark, data_dir), read_input(spark, data_dir, "run_log")
    )


def restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List datasets whose latest run did not complete, with the step to restart from."""
    return runs.restart_plan(read_input(spark, data_dir, "run_log"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs on the same dataset, which may have mixed data from two downloads."""
    return runs.find_overlapping_runs(read_input(spark, data_dir, "run_log"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the causes of ingest step failures by portal, including which are resolved by a retry."""
    return runs.failure_causes(read_input(spark, data_dir, "run_log"))


def step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each ingest step succeeds, fails, stops or is retried, by portal."""
    return runs.step_reliability(read_input(spark, data_dir, "run_log"))


def download_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of download time on dataset size per portal, for planning refresh windows."""
    return fit_download_times(read_input(spark, data_dir, "run_log"))
