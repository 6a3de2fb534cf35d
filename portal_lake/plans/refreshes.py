"""Plans for full refresh, rollback and storage retention of published tables."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.jobs.ingest import ingest_responses
from portal_lake.jobs.publish import publish_stage
from portal_lake.jobs.retention import (
    plan_retention,
    list_stored_copies,
    superseded_folders,
)
from portal_lake.jobs.stage import with_staged_descriptors
from portal_lake.jobs.undo import rollback_refresh
from portal_lake.operators.datasets import list_datasets
from portal_lake.plans.common import save_and_reload, filter_loaded, open_staged_lake
from portal_lake.sources.inputs import read_input
from portal_lake.sources.lake import Lake
from portal_lake.sources.table_reader import VALUE_FIELDS, describe_tables, scan_values


def table_overwrite(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish previously staged data using its saved descriptors, then refresh from the latest download."""
    lake = open_staged_lake(spark, data_dir, root)
    initial_report = _publish_old_stage(lake, data_dir)
    refresh_report = _refresh(lake, data_dir)
    join_keys = ["dataset_id", "table_path"]
    tables = (
        filter_loaded(initial_report)
        .select(*join_keys, F.col("row_count").alias("rows_before"))
        .join(
            filter_loaded(refresh_report).select(*join_keys, "status"),
            join_keys,
            "full",
        )
    )
    outcome = (
        F.when(F.isnull("status"), "kept")
        .when(F.isnull("rows_before"), "created")
        .otherwise("replaced")
    )
    return tables.join(
        describe_tables(lake, tables.select("table_path")), "table_path"
    ).select(
        "dataset_id",
        outcome.alias("outcome"),
        "field_names",
        "spark_types",
        "rows_before",
        "row_count",
    )


def table_rollback(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish and refresh, then roll back the refresh and report each table's restored schema and row statistics."""
    lake = open_staged_lake(spark, data_dir, root)
    _publish_old_stage(lake, data_dir)
    _refresh(lake, data_dir)
    rollback_report = rollback_refresh(lake, read_input(spark, data_dir, "datasets"))
    table_paths = rollback_report.select("table_path")
    null_count = F.count_if(reduce(and_, map(F.isnull, VALUE_FIELDS.values()))).alias(
        "null_cells"
    )
    cell_stats = (
        scan_values(lake, table_paths)
        .groupBy("table_path")
        .agg(null_count, F.sum(F.length("text_value")).alias("text_chars"))
    )
    metric_cols = ["row_count", "null_cells", "text_chars"]
    return (
        rollback_report.join(describe_tables(lake, table_paths), "table_path")
        .join(cell_stats, "table_path", "left")
        .fillna(0, metric_cols)
        .select(
            "dataset_id",
            "outcome",
            "field_names",
            "spark_types",
            *metric_cols,
            "rows_undone"
        )
    )


def retention_plan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish and refresh, then report which staging folders and tables are superseded and their storage usage.

    Unused version folders of the lake's internal tables are listed in ``reports/superseded_folders``.
    """
    lake = open_staged_lake(spark, data_dir, root)
    _publish_old_stage(lake, data_dir)
    initial_folders = list_stored_copies(lake).select("folder")
    _refresh(lake, data_dir)
    save_and_reload(lake, "reports/superseded_folders", superseded_folders(lake))
    plan = plan_retention(lake).join(
        read_input(spark, data_dir, "datasets"), "dataset_id", "semi"
    )
    # A live folder is a new generation if the refresh created it or archived its previous contents.
    refreshed_folders = (
        plan.join(initial_folders, "folder", "anti")
        .select(F.col("live_folder").alias("folder"))
        .distinct()
    )
    return (
        plan.join(
            refreshed_folders.withColumn("generation", F.lit(2)), "folder", "left"
        )
        .fillna(1, ["generation"])
        .select(
            "dataset_id",
            "kind",
            "generation",
            "action",
            "staged_files",
            "row_count",
            "folder",
            "total_bytes",
        )
    )


def _publish_old_stage(lake: Lake, data_dir: str) -> DataFrame:
    datasets = with_staged_descriptors(
        lake, read_input(lake.spark, data_dir, "datasets")
    )
    return publish_stage(lake, list_datasets(datasets)).report


def _refresh(lake: Lake, data_dir: str) -> DataFrame:
    datasets, responses = (
        read_input(lake.spark, data_dir, name) for name in ("datasets", "api_pages")
    )
    return ingest_responses(lake, datasets, responses)
