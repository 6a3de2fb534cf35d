"""Single-table maintenance: compaction, rollback and partition-level upserts."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.jobs.manifest import manifest, record_tables
from portal_lake.sources.delta import is_delta_table
from portal_lake.sources.files import list_subfolders
from portal_lake.sources.lake import Lake
from portal_lake.sources.table_reader import data_files
from portal_lake.sources.table_writer import DEFAULT_LAYOUT, TableLayout
from portal_lake.sources.tasks import create_single_row_df
from portal_lake.workspace import materialize


class Compaction(NamedTuple):
    row_count: int
    files_before: int
    files_after: int


def compact(
    lake: Lake, table_path: str, layout: TableLayout = DEFAULT_LAYOUT
) -> Compaction:
    """Rewrite an unpartitioned table into files of about ``layout.file_bytes``, if that reduces the file count.

    The new files replace the old ones only if the row counts match.
    """
    _require_non_delta(lake, table_path, "OPTIMIZE")
    table = lake.read(table_path)
    row_count = table.count()
    listing = data_files(lake, create_single_row_df(lake.spark, table_path=table_path))
    [(files_before, total_bytes)] = listing.agg(
        F.count("*"), F.sum("size_bytes")
    ).collect()
    target_file_count = max(ceil((total_bytes or 0) / layout.file_bytes), 1)
    if target_file_count >= files_before:
        return Compaction(row_count, files_before, files_before)
    with lake.draft() as draft:
        table.coalesce(target_file_count).write.options(
            **layout.writer_options
        ).parquet(draft.folder.uri(table_path))
        new_row_count = lake.read(draft.prefix + table_path).count()
        if new_row_count != row_count:
            raise RuntimeError(
                f"compacting {table_path} gave {new_row_count} rows instead of {row_count}"
            )
        files_after = len(draft.folder.data_files(table_path))
        draft.promote(table_path)
    _update_manifest(lake, table_path)
    return Compaction(row_count, files_before, files_after)


def roll_back(lake: Lake, table_path: str) -> DataFrame:
    """Restore and return the previous version of a table. Its staged files and catalog entry are unchanged."""
    _require_non_delta(lake, table_path, "RESTORE")
    lake.bring_back(table_path)
    _update_manifest(lake, table_path)
    return lake.read(table_path)


def upsert_partitions(
    lake: Lake,
    table_path: str,
    updates: DataFrame,
    partition: str,
    key: str,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Upsert ``updates`` by ``key`` into a table partitioned by ``partition``, and return the table.

    Only the affected partitions are read and overwritten. Null is treated as a regular partition value.
    Rows are assumed not to move between partitions.
    """

    def read_table() -> DataFrame:
        return (
            lake.spark.read.schema(updates.schema)
            .parquet(lake.folder.pattern(table_path))
            .select(*updates.columns)
        )

    merged = updates
    if lake.folder.exists(table_path):
        merged = materialize(updates)
        merged = merged.unionByName(
            _filter_to_partitions(read_table(), merged, partition).join(
                merged, key, "anti"
            )
        )
    with lake.draft() as draft:
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        writer = (
            merged.hint("rebalance", partition)
            .write.options(**layout.writer_options)
            .partitionBy(partition)
        )
        writer.parquet(draft.folder.uri(table_path))
        draft.promote_all(
            materialize(list_subfolders(lake.spark, draft.folder, table_path))
        )
    lake.folder.write(f"{table_path}/_SUCCESS", b"")
    return read_table()


def _require_non_delta(lake: Lake, table_path: str, command: str) -> None:
    if is_delta_table(lake, table_path):
        raise ValueError(
            f"{table_path} has a Delta log, which must know of every change; use {command} instead"
        )


def _update_manifest(lake: Lake, table_path: str) -> None:
    if manifest(lake).exists():
        record_tables(lake, create_single_row_df(lake.spark, table_path=table_path))


def _filter_to_partitions(
    table: DataFrame, updates: DataFrame, partition: str
) -> DataFrame:
    """Filter on literal values to enable partition pruning. Collects one value per affected partition."""
    partition_value = F.col(partition).cast("string")
    affected_values = [
        row[0] for row in updates.select(partition_value).distinct().collect()
    ]
    return table.where(
        partition_value.isin(affected_values)
        | (partition_value.isNull() & F.lit(None in affected_values))
    )
