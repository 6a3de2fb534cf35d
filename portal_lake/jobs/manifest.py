"""Track the data files of each published table in a manifest, and verify storage against it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.operators.joins import Lookup
from portal_lake.sources.lake import Lake
from portal_lake.sources.table_reader import data_files, read_footers
from portal_lake.sources.versioned import SnapshotTable


def manifest(lake: Lake) -> SnapshotTable:
    """Return the manifest table, which has one row per data file of each published table."""
    return SnapshotTable(
        lake,
        "manifest",
        "table_path string, file_name string, size_bytes bigint, row_count bigint",
    )


def last_refresh(lake: Lake) -> SnapshotTable:
    """Return the snapshot of table paths written by the latest publish run, with the name of that run."""
    return SnapshotTable(lake, "last_refresh", "table_path string, run string")


def record_files(lake: Lake, tables: Lookup, files: DataFrame) -> None:
    """Replace the manifest entries for ``tables`` with ``files``, keeping the entries for all other tables."""
    manifest_table = manifest(lake)
    manifest_table.replace(
        tables.attach(manifest_table.read(), "anti").unionByName(
            files.select(*manifest_table.schema.names)
        )
    )


def record_tables(lake: Lake, table_paths: DataFrame) -> None:
    """Rebuild manifest entries from Parquet footers for tables that were modified outside a publish run."""
    tables = Lookup.of(table_paths.toDF("table_path"), ["table_path"])
    record_files(lake, tables, read_footers(lake, tables.rows))


def files_by_table(lake: Lake) -> DataFrame:
    """Return each table's row count, file count, total size and sorted file names from the manifest."""
    entries = manifest(lake).read()
    return entries.groupBy("table_path").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"),
    )


def verify_tables(lake: Lake) -> DataFrame:
    """Compare every table in the manifest with a listing of its folder; no data is read.

    A table is ``damaged`` if a recorded file is missing or differs in size, or if its folder has an untracked
    data file, which readers would treat as part of the table. Otherwise it is ``intact``.
    """
    entries = manifest(lake).read()
    actual_files = data_files(
        lake, entries.select("table_path").distinct()
    ).withColumnRenamed("size_bytes", "found_bytes")
    expected_bytes = F.col("size_bytes")
    actual_bytes = F.col("found_bytes")
    return (
        entries.join(actual_files, ["table_path", "file_name"], "full")
        .groupBy("table_path")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_if(actual_bytes.isNull()).alias("missing_files"),
            F.count_if(actual_bytes != expected_bytes).alias("resized_files"),
            F.count_if(expected_bytes.isNull()).alias("stray_files"),
            F.when(F.bool_and(actual_bytes.eqNullSafe(expected_bytes)), "intact")
            .otherwise("damaged")
            .alias("verdict"),
        )
    )
