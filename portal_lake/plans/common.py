"""Shared plan helpers for accessing the lake, the listed datasets and the latest descriptors."""

import logging

from pyspark.sql import DataFrame, SparkSession

from portal_lake.jobs.stage import restore_stage
from portal_lake.operators.datasets import list_datasets
from portal_lake.operators.descriptors import get_latest_descriptors
from portal_lake.operators.joins import Lookup
from portal_lake.sources.inputs import read_input
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import SnapshotTable
from portal_lake.workspace import new_output_location

logger = logging.getLogger(__name__)


def open_lake(spark: SparkSession, root: str | None) -> Lake:
    """Open the lake at ``root``, defaulting to a new lake in the session's shared folder."""
    return Lake(spark, root or new_output_location(spark, "lake"))


def open_staged_lake(spark: SparkSession, data_dir: str, root: str | None) -> Lake:
    """Open a lake and restore its staging area from the ``stage_files`` archive."""
    lake = open_lake(spark, root)
    restore_stage(lake, read_input(spark, data_dir, "stage_files"))
    return lake


def read_listed_datasets(
    spark: SparkSession, data_dir: str, apply_overrides: bool = False
) -> Lookup:
    return list_datasets(read_input(spark, data_dir, "datasets"), apply_overrides)


def read_latest_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest descriptor of each dataset published by the portals."""
    return get_latest_descriptors(read_input(spark, data_dir, "descriptor_fetches"))


def filter_loaded(report: DataFrame) -> DataFrame:
    return report.where(report.status == "loaded")


def save_and_reload(lake: Lake, table_key: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as the latest snapshot of the table at ``table_key`` and read it back."""
    logger.info("Storing %s", lake.folder.uri(table_key))
    return SnapshotTable(lake, table_key, df.schema).replace(df)
