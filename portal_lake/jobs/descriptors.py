"""Maintain a snapshot of all portals' descriptors in the lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY, descriptor_key, is_path_segment
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import SnapshotTable


def descriptor_snapshot(lake: Lake) -> SnapshotTable:
    """Return the snapshot table, used instead of one file per descriptor. ``object_key`` is unique within a portal."""
    return SnapshotTable(
        lake,
        "descriptors",
        "portal string, dataset_id string, object_key string, raw_json string",
    )


def save_descriptors(lake: Lake, descriptors_df: DataFrame) -> DataFrame:
    """Overwrite the snapshot, preserving the raw JSON exactly. Skip rows whose portal or id is not path-safe."""
    is_safe = is_path_segment(F.col("portal")) & is_path_segment(F.col("dataset_id"))
    snapshot_df = descriptors_df.where(is_safe).select(
        *DATASET_KEY, descriptor_key(), "raw_json"
    )
    return descriptor_snapshot(lake).replace(snapshot_df)
