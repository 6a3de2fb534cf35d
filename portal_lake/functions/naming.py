"""Naming and path conventions for datasets in the lake. Paths are relative to the lake root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASET_KEY = ("portal", "dataset_id")

# Catalog and schema used when a dataset does not specify its own.
DEFAULT_CATALOG = "PublicHealth"
DEFAULT_SCHEMA = "sdoh"

# Staging folder, table folder, and file name of a staged descriptor.
STAGE_FOLDER = "stage"
TABLE_FOLDER = "delta"
DESCRIPTOR_FILE = "metadata.json"


def table_name() -> Column:
    """Derive the table name from ``dataset_id`` by replacing hyphens with underscores."""
    return F.translate("dataset_id", "-", "_").alias("table_name")


def table_path() -> Column:
    """Build the table path from the ``portal`` and ``dataset_id`` columns."""
    return F.concat_ws("/", F.lit(TABLE_FOLDER), "portal", "dataset_id").alias(
        "table_path"
    )


def dataset_of_table() -> Column:
    """Extract ``dataset_id`` from the ``table_path`` column."""
    return F.substring_index("table_path", "/", -1).alias("dataset_id")


def stage_path() -> Column:
    """Build the staging path for the row's ``dataset_id``, with a trailing slash."""
    return F.concat(F.lit(f"{STAGE_FOLDER}/"), "dataset_id", F.lit("/")).alias(
        "stage_path"
    )


def descriptor_key() -> Column:
    """Build the object key of the staged descriptor for the row's ``dataset_id``."""
    return F.concat(stage_path(), F.lit(DESCRIPTOR_FILE)).alias("object_key")


def part_key(part_no: Column) -> Column:
    """Build the object key of a staged CSV part file for the row's ``dataset_id``."""
    return F.concat(stage_path(), F.format_string("PART-%03d.csv", part_no)).alias(
        "object_key"
    )


def is_path_segment(name: Column) -> Column:
    """Check whether ``name`` is a single, non-empty path segment that cannot cause path traversal."""
    return ~name.isin("", ".", "..") & ~name.contains("/")
