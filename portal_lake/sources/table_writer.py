"""Write typed Parquet tables: one with Spark's writer, or thousands with different schemas in one job."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from portal_lake.settings import MIB
from portal_lake.sources.files import move_files
from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import Lake
from portal_lake.sources.tasks import map_batches, runs
from portal_lake.workspace import materialize

# Temporary location for data files until the job that wrote them succeeds.
UNCOMMITTED_FOLDER = "loose"

DATA_FILE_SCHEMA = "table_path string, file_name string, size_bytes bigint, row_count bigint, null_counts array<bigint>"

_MAX_GROUP_BYTES = 64 * MIB


@dataclass(frozen=True)
class TableLayout:
    """Parquet row group and file sizes. ``max_rows_per_group`` is a hard limit; the other settings are targets."""

    min_rows_per_group: int = 0
    max_rows_per_group: int = 100_000
    file_bytes: int = 128 * MIB

    def __post_init__(self):
        if (
            not 0 <= self.min_rows_per_group <= self.max_rows_per_group
            or self.max_rows_per_group < 1
        ):
            raise ValueError(
                "rows per group need 0 <= minimum <= maximum and a maximum of at least 1"
            )

    @property
    def least_input_bytes(self) -> int:
        """The input bytes a task should receive per table so that its row groups can reach the minimum size."""
        return _MAX_GROUP_BYTES if self.min_rows_per_group else 0

    @property
    def writer_options(self) -> dict[str, int]:
        return {"parquet.block.row.count.limit": self.max_rows_per_group}


DEFAULT_LAYOUT = TableLayout()


def write_table(
    lake: Lake,
    df: DataFrame,
    table_path: str,
    layout: TableLayout = DEFAULT_LAYOUT,
    max_rows_per_file: int = 0,
) -> None:
    """Overwrite a table's data and schema. If computing ``df`` fails, the existing table is left unchanged."""
    if layout.min_rows_per_group > 0:
        # Only a file's last row group can be undersized, so merge small partitions first.
        df = df.hint("rebalance")
    with lake.draft() as draft:
        writer = df.write.options(
            maxRecordsPerFile=max_rows_per_file, **layout.writer_options
        )
        writer.parquet(draft.folder.uri(table_path))
        draft.promote(table_path)


def table_spec(table_name: Column, title: Column, fields: Column) -> Column:
    """Serialize a table's schema and footer metadata to JSON for :func:`write_data_files`."""
    footer = F.struct(table_name.alias("table_name"), title.alias("title")).alias(
        "footer"
    )
    spec = F.struct(
        fields["field_name"].alias("names"), fields["spark_type"].alias("types"), footer
    )
    return F.to_json(spec, {"ignoreNullFields": "true"}).alias("table_spec")


def write_data_files(
    folder: Folder, chunks_df: DataFrame, layout: TableLayout = DEFAULT_LAYOUT
) -> tuple[DataFrame, DataFrame]:
    """Write the data files of any number of tables in one pass, without a shuffle.

    Spark's writer supports one schema per job, which would require a job per table. Instead, each row of
    ``chunks_df`` holds a ``table_path``, its ``table_spec``, the ``typed`` values for a chunk of its rows and an
    array of ``notes``. A task starts a new file whenever the table changes, so chunks should be
    clustered by table. A table whose chunks have no values gets a file with zero rows.

    Returns the written files (``DATA_FILE_SCHEMA``) and one row per note, so callers can capture errors
    in the same pass. Files are written to ``UNCOMMITTED_FOLDER`` with names unique to the task attempt.
    Files from failed attempts are not returned, so they are never committed.
    """
    file_type = StructType.fromDDL(DATA_FILE_SCHEMA)
    arrow_file_type = to_arrow_type(file_type)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = _PartitionWriter(folder, layout)
        note_type = None
        for batch in batches:
            writer.append(batch)
            notes = batch["notes"].flatten()
            note_type = batch["notes"].type.value_type
            yield pa.record_batch(
                {"file": pa.nulls(len(notes), arrow_file_type), "note": notes}
            )
        if files := writer.close():
            yield pa.record_batch(
                {
                    "file": pa.array(files, arrow_file_type),
                    "note": pa.nulls(len(files), note_type),
                }
            )

    schema = (
        StructType()
        .add("file", file_type)
        .add("note", chunks_df.schema["notes"].dataType.elementType)
    )
    results_df = materialize(
        map_batches(
            chunks_df.select("table_path", "table_spec", "typed", "notes"),
            write_partition,
            schema,
        )
    )
    return results_df.where("file IS NOT NULL").select("file.*"), results_df.where(
        "note IS NOT NULL"
    ).select("note.*")


def plan_data_file_moves(files_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return each uncommitted file's source key under ``prefix`` and its destination key in the table folder."""
    source_key = F.concat_ws(
        "/",
        F.lit(prefix + UNCOMMITTED_FOLDER),
        F.substring_index("file_name", "-", 2),
        "file_name",
    )
    return files_df.select(source_key, F.concat_ws("/", "table_path", "file_name"))


def commit_data_files(folder: Folder, files_df: DataFrame) -> None:
    """Move uncommitted data files into their table folders."""
    move_files(folder, plan_data_file_moves(files_df))


def _uncommitted_file_key(file_name: str) -> str:
    """Return a file's key in its task attempt's folder, which is named after the file name prefix."""
    return f"{UNCOMMITTED_FOLDER}/{file_name.rpartition('-')[0]}/{file_name}"


class _PartitionWriter:
    """Writes one task's chunks to data files, keeping one file open at a time."""

    def __init__(self, folder: Folder, layout: TableLayout):
        self._folder = folder
        self._layout = layout
        self._attempt = uuid.uuid4().hex
        self._open: _DataFileWriter | None = None
        self._written: list[dict] = []

    def append(self, batch: pa.RecordBatch) -> None:
        specs = batch["table_spec"]
        values_by_type = dict(
            zip(batch["typed"].type.names, batch["typed"].flatten(), strict=True)
        )
        for table_path, chunk_slice in runs(batch["table_path"]):
            is_same_table = (
                self._open is not None and self._open.table_path == table_path
            )
            spec = (
                self._open.spec
                if is_same_table
                else json.loads(specs[chunk_slice.start].as_py())
            )
            rows = _build_arrow_table(
                {
                    spark_type: values[chunk_slice].flatten()
                    for spark_type, values in values_by_type.items()
                },
                spec,
            )
            if not is_same_table or self._open.is_full:
                # Carry a full file's buffered rows over to the next file, which could otherwise get too few rows.
                rows = (
                    pa.concat_tables([self._open.take_held(), rows])
                    if is_same_table
                    else rows
                )
                file_name = f"part-{self._attempt}-{len(self.close()):05d}.parquet"
                self._open = _DataFileWriter(
                    self._folder, table_path, file_name, spec, self._layout
                )
            self._open.append(rows)

    def close(self) -> list[dict]:
        """Close the current file and return metadata for all files written so far."""
        if self._open is not None:
            self._written.append(self._open.close())
            self._open = None
        return self._written


class _DataFileWriter:
    """Writes a single Parquet file, with the table's name and title in its footer."""

    def __init__(
        self,
        folder: Folder,
        table_path: str,
        file_name: str,
        spec: dict,
        layout: TableLayout,
    ):
        self.table_path = table_path
        self.spec = spec
        self._file_name = file_name
        self._layout = layout
        self._sink = folder.create(_uncommitted_file_key(file_name))
        self._writer: pq.ParquetWriter | None = None
        self._held: pa.Table | None = None
        self._row_count = 0
        self._null_counts = np.zeros(len(spec["names"]), np.int64)

    @property
    def is_full(self) -> bool:
        return self._row_count > 0 and self._sink.tell() >= self._layout.file_bytes

    def append(self, rows: pa.Table) -> None:
        """Write full row groups, buffering enough rows for the last group to reach the minimum size."""
        if self._writer is None:
            self._writer, self._held = pq.ParquetWriter(self._sink, rows.schema), rows
        else:
            self._held = pa.concat_tables([self._held, rows])
        min_rows = self._layout.min_rows_per_group
        max_rows = self._layout.max_rows_per_group
        flushable_rows = self._held.num_rows - min_rows
        if flushable_rows >= max_rows:
            self._flush(flushable_rows - flushable_rows % max_rows)
        elif self._held.get_total_buffer_size() >= _MAX_GROUP_BYTES:
            self._flush(
                flushable_rows if flushable_rows >= min_rows else self._held.num_rows
            )

    def take_held(self) -> pa.Table:
        buffered_rows, self._held = self._held, self._held.slice(0, 0)
        return buffered_rows

    def close(self) -> dict:
        min_rows = self._layout.min_rows_per_group
        max_rows = self._layout.max_rows_per_group
        if self._held.num_rows > max_rows and self._held.num_rows >= 2 * min_rows:
            self._flush(self._held.num_rows - min_rows)
        self._flush(self._held.num_rows)
        self._writer.close()
        size_bytes = self._sink.tell()
        self._sink.close()
        return {
            "table_path": self.table_path,
            "file_name": self._file_name,
            "size_bytes": size_bytes,
            "row_count": self._row_count,
            "null_counts": self._null_counts.tolist(),
        }

    def _flush(self, num_rows: int) -> None:
        if num_rows:
            rows_to_write, self._held = self._held.slice(0, num_rows), self._held.slice(
                num_rows
            )
            self._writer.write_table(rows_to_write, self._layout.max_rows_per_group)
            self._row_count += num_rows
            self._null_counts += [column.null_count for column in rows_to_write.columns]


def _build_arrow_table(values_by_type: dict[str, pa.Array], spec: dict) -> pa.Table:
    """Build an Arrow table by splitting row-major value arrays, one per type, into columns.

    Columns are copied because a slice would keep its whole batch, including notes, in memory until the row group is full.
    """

    def iter_columns(spark_type: str) -> Iterator[pa.Array]:
        values = values_by_type[spark_type]
        num_columns = spec["types"].count(spark_type)
        return (
            values.take(np.arange(offset, len(values), num_columns))
            for offset in range(num_columns)
        )

    column_iterators = {
        spark_type: iter_columns(spark_type) for spark_type in values_by_type
    }
    columns = [next(column_iterators[spark_type]) for spark_type in spec["types"]]
    return pa.Table.from_arrays(columns, spec["names"], metadata=spec["footer"])
