"""List, read, write and move many small files as Spark jobs.

Spark's file sources hold the whole listing on the driver, skip empty files and names that start with
``_`` or ``.``, and generate their own output file names. A stage has one file per page and its file names
are significant, so this module represents listings as DataFrames and opens the files in tasks.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from portal_lake.operators.joins import Lookup
from portal_lake.settings import BATCH_BYTES, BYTES_PER_TASK, MIB
from portal_lake.sources.folder import Folder
from portal_lake.sources.tasks import (
    batch_by_weight,
    execute,
    flat_map,
    for_each,
    map_batches,
    create_single_row_df,
    repartition_across_cores,
)
from portal_lake.workspace import materialize

# Cost of opening a file, expressed as the bytes that could be read and converted in the same time.
_OPEN_COST_BYTES = 2 * 1024
# Approximate number of splits per task, to limit the skew caused by hash assignment.
_SPLITS_PER_TASK = 4
# Large inputs use finer splits, as long as each split is big enough to justify its own data file.
_FINE_SPLITS_PER_TASK = 16
_FINE_SPLIT_BYTES = 2 * MIB
# Approximate maximum number of files from one group that a task sorts.
_FILES_PER_SORT = 100_000
# Moves on an object store are I/O-bound, so each task runs several concurrently.
_MAX_CONCURRENT_MOVES = 16

_LISTING_SCHEMA = "object_key string, size_bytes bigint, modified_at timestamp_ntz"


def list_subfolders(spark: SparkSession, folder: Folder, key: str) -> DataFrame:
    """Return the ``folder_key`` of each immediate subfolder of ``key``."""
    return list_subfolders_of(folder, create_single_row_df(spark, key=key))


def list_subfolders_of(folder: Folder, folder_keys_df: DataFrame) -> DataFrame:
    """Return the ``folder_key`` of each immediate subfolder of the folders in a single-column DataFrame."""

    def scan_subfolders(row: dict) -> Iterator[dict]:
        return (
            {"folder_key": entry.path}
            for entry in folder.scan(row["key"])
            if not entry.is_file
        )

    return flat_map(folder_keys_df.toDF("key"), scan_subfolders, "folder_key string")


def list_files(
    folder: Folder, folder_keys_df: DataFrame, recursive: bool = False
) -> DataFrame:
    """Return ``object_key, size_bytes, modified_at`` for the files under a single-column DataFrame of folder keys.

    One task streams the file names of each folder, and the stat calls are distributed across all tasks.
    """

    def scan_files(row: dict) -> Iterator[dict]:
        return (
            _to_listing_row(entry)
            for entry in folder.scan(row["folder_key"], recursive)
            if entry.is_file
        )

    return stat_files(
        folder,
        flat_map(
            repartition_across_cores(folder_keys_df.toDF("folder_key")),
            scan_files,
            _LISTING_SCHEMA,
        ),
    )


def stat_files(folder: Folder, keys_df: DataFrame) -> DataFrame:
    """Return a listing row for each ``object_key`` that is a file. Rows that already have a size pass through."""

    def stat_file(row: dict) -> Iterator[dict]:
        if row.get("size_bytes") is not None:
            yield row
        elif (entry := folder.info(row["object_key"])).is_file:
            yield _to_listing_row(entry)

    return materialize(
        flat_map(repartition_across_cores(keys_df), stat_file, _LISTING_SCHEMA)
    )


def read_cost_bytes() -> Column:
    """Return the estimated cost of reading each row's file, in bytes."""
    return F.coalesce("size_bytes", F.lit(0)) + _OPEN_COST_BYTES


def partition_files(
    files_df: DataFrame,
    group_col: str | None = None,
    least_bytes: int = 0,
    lookup: Lookup | None = None,
) -> DataFrame:
    """Repartition a materialized listing to balance read cost across tasks, using splits of adjacent files.

    Files with the same ``group_col`` value stay in one partition unless they fill several splits of at least
    ``least_bytes``. If the listing already has ``group_cost`` (the group total) and ``cost_before`` (the running
    total before each file), the sort that computes them is skipped. ``lookup`` is inner-joined, which drops
    unmatched files.
    """
    spark = files_df.sparkSession
    group_key = F.col(group_col) if group_col else F.lit("")
    total_cost = files_df.agg(F.sum(read_cost_bytes())).first()[0] or 1
    # Round the task count up to a multiple of the core count so the last wave leaves no core idle.
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = ceil(total_cost / BYTES_PER_TASK.of(spark) / num_cores) * num_cores
    split_bytes = min(
        total_cost / num_tasks / _SPLITS_PER_TASK,
        max(total_cost / num_tasks / _FINE_SPLITS_PER_TASK, _FINE_SPLIT_BYTES),
    )
    num_splits = F.greatest(
        F.floor(F.col("group_cost") / max(split_bytes, least_bytes)), F.lit(1)
    )
    split_index = F.coalesce(
        F.floor(F.col("cost_before") / F.col("group_cost") * num_splits), F.lit(0)
    )
    weighted_df = (
        files_df
        if "cost_before" in files_df.columns
        else _with_read_costs(files_df.withColumn("_group", group_key))
    )
    partitioned_df = (
        lookup.attach(weighted_df, count_in=files_df) if lookup else weighted_df
    ).repartitionById(
        num_tasks, F.pmod(F.hash(group_key) + split_index, F.lit(num_tasks)).cast("int")
    )
    return partitioned_df.drop("group_cost", "cost_before").sortWithinPartitions(
        "object_key"
    )


def read_files(
    folder: Folder,
    files_df: DataFrame,
    lookup: Lookup | None = None,
    least_bytes: int = 0,
) -> DataFrame:
    """Partition a listing by ``dataset_id`` with :func:`partition_files` and read each file into ``file_bytes``.

    Rows with null ``size_bytes`` have no file and get null ``file_bytes``.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys_and_sizes = zip(
                batch["object_key"].to_pylist(),
                batch["size_bytes"].to_pylist(),
                strict=True,
            )
            contents = (
                None if size is None else folder.read(key)
                for key, size in keys_and_sizes
            )
            start = 0
            for chunk in batch_by_weight(
                contents, lambda content: len(content or b""), BATCH_BYTES.default
            ):
                yield batch.slice(start, len(chunk)).append_column(
                    "file_bytes", pa.array(chunk, pa.binary())
                )
                start += len(chunk)

    # Lookup columns can be larger than a small file. Join broadcast lookups last so they bypass the shuffle and Python.
    join_after_read = lookup is not None and lookup.is_small
    listing_df = partition_files(
        files_df, "dataset_id", least_bytes, None if join_after_read else lookup
    )
    listing_df = lookup.attach(listing_df, "semi") if join_after_read else listing_df
    contents_df = map_batches(
        listing_df,
        read_batches,
        StructType([*listing_df.schema, StructField("file_bytes", BinaryType())]),
    )
    return lookup.attach(contents_df) if join_after_read else contents_df


def write_files(folder: Folder, files_df: DataFrame) -> None:
    """Write each non-null ``file_bytes`` to its ``object_key``.

    Each file is written atomically, so tasks are safe to retry.
    """
    execute(write_files_lazily(folder, files_df))


def write_and_list(
    folder: Folder, files_df: DataFrame, temp_prefix: str | None = None
) -> DataFrame:
    """Write files like :func:`write_files` and return the rows with ``size_bytes`` instead of ``file_bytes``.

    With ``temp_prefix``, each task attempt writes to its own folder under that prefix, and ``object_key`` is updated
    to match. Files from failed attempts are never referenced, so no temporary name or rename is needed.
    """
    sized_df = files_df.withColumn(
        "size_bytes", F.octet_length("file_bytes").cast("bigint")
    )
    return materialize(
        write_files_lazily(folder, sized_df)
        if temp_prefix is None
        else _write_to_attempt_folders(folder, sized_df, temp_prefix)
    )


def write_files_lazily(folder: Folder, files_df: DataFrame) -> DataFrame:
    """Return the rows without ``file_bytes``. The files are written when the result is evaluated."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, content in zip(
                batch["object_key"].to_pylist(), batch["file_bytes"], strict=True
            ):
                if content.is_valid:
                    folder.write(key, content.as_buffer())
            yield batch.drop_columns("file_bytes")

    return map_batches(files_df, write_batches, files_df.drop("file_bytes").schema)


def move_files(folder: Folder, moves_df: DataFrame, missing_ok: bool = False) -> None:
    """Move files from the source key in the first column to the target key in the second."""

    def move_file(row: dict) -> None:
        if not missing_ok or folder.exists(row["source"]):
            folder.move(row["source"], row["target"])

    for_each(
        repartition_across_cores(moves_df.toDF("source", "target")),
        move_file,
        1 if folder.renames_folders else _MAX_CONCURRENT_MOVES,
    )


def _write_to_attempt_folders(
    folder: Folder, files_df: DataFrame, temp_prefix: str
) -> DataFrame:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_prefix = f"{temp_prefix}/{uuid.uuid4().hex}"
        for batch in batches:
            keys = [
                f"{attempt_prefix}/{key}" for key in batch["object_key"].to_pylist()
            ]
            for key, content in zip(keys, batch["file_bytes"], strict=True):
                if content.is_valid:
                    with folder.create(key) as file:
                        file.write(content.as_buffer())
            key_index = batch.schema.get_field_index("object_key")
            yield batch.set_column(
                key_index, batch.field(key_index), pa.array(keys, pa.string())
            ).drop_columns("file_bytes")

    return map_batches(files_df, write_batches, files_df.drop("file_bytes").schema)


def _with_read_costs(files_df: DataFrame) -> DataFrame:
    cost = read_cost_bytes()
    group_totals_df = files_df.groupBy("_group").agg(
        F.sum(cost).alias("group_cost"), F.count("*").alias("_files")
    )
    # Salt large groups to avoid a full sort: a file's relative position in its bucket approximates that in its group.
    bucket_window = Window.partitionBy(
        "_group",
        F.pmod(F.xxhash64("object_key"), F.ceil(F.col("_files") / _FILES_PER_SORT)),
    )
    cost_fraction = (
        F.sum(cost).over(bucket_window.orderBy("object_key")) - cost
    ) / F.sum(cost).over(bucket_window)
    weighted_df = (
        Lookup.of(group_totals_df, ["_group"])
        .attach(files_df)
        .withColumn("cost_before", cost_fraction * F.col("group_cost"))
    )
    return weighted_df.drop("_group", "_files")


def _to_listing_row(entry: FileInfo) -> dict:
    modified_at = entry.mtime and entry.mtime.astimezone(UTC).replace(tzinfo=None)
    return {
        "object_key": entry.path,
        "size_bytes": entry.size,
        "modified_at": modified_at,
    }
