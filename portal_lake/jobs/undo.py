"""Roll back the latest refresh of multiple tables by restoring the copies it retired."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions import naming
from portal_lake.jobs.manifest import last_refresh, manifest, record_tables
from portal_lake.sources.lake import RETIRED_FOLDER, Lake
from portal_lake.sources.table_reader import data_files
from portal_lake.workspace import materialize


def rollback_refresh(lake: Lake, datasets: DataFrame) -> DataFrame:
    """Restore the table of each ``portal, dataset_id`` to its state before the latest publishing run.

    Returns ``dataset_id, table_path, outcome, rows_undone`` for each dataset that has a table. The outcome is
    ``restored``, ``no_earlier`` if the run created the table, or ``not_refreshed``, which also covers tables that
    were already rolled back. No data is reconverted, and the replaced files are themselves retired. If a move fails,
    no table is rolled back. Stages and catalog entries are left unchanged.
    """
    with lake.draft() as draft:
        refreshed = last_refresh(lake).read()
        [(latest_run,)] = refreshed.agg(F.max("run")).collect()
        rollback_draft = replace(draft, prefix=f"{RETIRED_FOLDER}/{latest_run}/")
        report = materialize(
            _rollback_outcomes(lake, datasets, refreshed, rollback_draft.prefix)
        )
        restored = report.where(F.col("outcome") == "restored").select("table_path")
        rollback_draft.promote_all(restored)
    record_tables(lake, restored)
    last_refresh(lake).replace(refreshed.join(restored, "table_path", "anti"))
    return report


def _rollback_outcomes(
    lake: Lake, datasets: DataFrame, refreshed: DataFrame, retired_prefix: str
) -> DataFrame:
    row_counts = (
        manifest(lake)
        .read()
        .groupBy("table_path")
        .agg(F.sum("row_count").alias("row_count"))
    )
    retired_files = data_files(
        lake, refreshed.select(F.concat(F.lit(retired_prefix), "table_path"))
    )
    live_path = F.substr("table_path", F.lit(len(retired_prefix) + 1)).alias(
        "table_path"
    )
    has_copy = F.col("has_copy")
    outcome = (
        F.when(has_copy, "restored")
        .when(F.col("run").isNotNull(), "no_earlier")
        .otherwise("not_refreshed")
    )
    return (
        datasets.where(naming.is_path_segment(F.col("dataset_id")))
        .select("dataset_id", naming.table_path())
        .distinct()
        .join(row_counts, "table_path")
        .join(refreshed, "table_path", "left")
        .join(
            retired_files.select(live_path, F.lit(True).alias("has_copy")).distinct(),
            "table_path",
            "left",
        )
        .withColumns(
            {"outcome": outcome, "rows_undone": F.when(has_copy, F.col("row_count"))}
        )
        .select("dataset_id", "table_path", "outcome", "rows_undone")
    )
