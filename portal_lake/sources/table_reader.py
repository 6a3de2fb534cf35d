"""Read the Parquet footers or values of many tables with different schemas in a single Spark job."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from portal_lake.settings import BATCH_BYTES
from portal_lake.sources.files import list_files, partition_files
from portal_lake.sources.lake import Lake
from portal_lake.sources.tasks import flat_map, map_batches, repartition_across_cores
from portal_lake.workspace import materialize

_DATA_FILE_PATTERN = r"(?s)\A(.*)/([^/._][^/]*)\z"
_BATCH_ROWS = 16_384
_READ_BUFFER_BYTES = 64 * 1024
_FOOTER_SCHEMA = """
    table_path string, file_name string, size_bytes bigint, row_count bigint, group_rows array<bigint>,
    field_names array<string>, spark_types array<string>, null_counts array<bigint>"""
VALUE_FIELDS = {
    "bigint": "long_value",
    "double": "double_value",
    "timestamp_ntz": "time_value",
    "boolean": "flag_value",
    "string": "text_value",
}
_VALUE_SCHEMA = "table_path string, field_name string, spark_type string, " + ", ".join(
    f"{field} {spark_type}" for spark_type, field in VALUE_FIELDS.items()
)


def data_files(lake: Lake, table_paths_df: DataFrame) -> DataFrame:
    """List the data files under the paths in a single-column DataFrame, excluding marker and checksum files."""
    return (
        list_files(lake.folder, table_paths_df)
        .where(F.col("object_key").rlike(_DATA_FILE_PATTERN))
        .select(
            "object_key",
            F.regexp_extract("object_key", _DATA_FILE_PATTERN, 1).alias("table_path"),
            F.regexp_extract("object_key", _DATA_FILE_PATTERN, 2).alias("file_name"),
            "size_bytes",
        )
    )


def read_footers(lake: Lake, table_paths_df: DataFrame) -> DataFrame:
    """Return a snapshot of each data file's row count, rows per row group, per-column null counts and schema."""
    folder = lake.folder

    def read_footer(file: dict) -> Iterator[dict]:
        with folder.open(file["object_key"]) as source:
            metadata = pq.read_metadata(source)
        schema = metadata.schema.to_arrow_schema()
        row_groups = [
            metadata.row_group(index) for index in range(metadata.num_row_groups)
        ]
        yield {
            **file,
            "row_count": metadata.num_rows,
            "group_rows": [row_group.num_rows for row_group in row_groups],
            "field_names": schema.names,
            "spark_types": [_to_spark_type(field.type) for field in schema],
            "null_counts": [
                _null_count(row_groups, column_index)
                for column_index in range(metadata.num_columns)
            ],
        }

    return materialize(
        flat_map(
            repartition_across_cores(data_files(lake, table_paths_df)),
            read_footer,
            _FOOTER_SCHEMA,
        )
    )


def describe_tables(lake: Lake, table_paths_df: DataFrame) -> DataFrame:
    """Return the stored schema and row count of each table, skipping tables that do not exist."""
    return (
        read_footers(lake, table_paths_df)
        .groupBy("table_path", "field_names", "spark_types")
        .agg(F.sum("row_count").alias("row_count"))
    )


def scan_values(lake: Lake, table_paths_df: DataFrame) -> DataFrame:
    """Unpivot the tables to one row per cell. Only the value column matching the cell's type is set; the rest are null."""
    folder = lake.folder
    schema = StructType.fromDDL(_VALUE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_pylist()):
            with folder.open(file["object_key"]) as source:
                for data_batch in _iter_record_batches(source):
                    for name, values in zip(
                        data_batch.schema.names, data_batch.columns, strict=True
                    ):
                        yield _to_long_format(
                            file["table_path"], name, values, arrow_schema
                        )

    return map_batches(
        partition_files(data_files(lake, table_paths_df)), scan_partition, schema
    )


def _iter_record_batches(source: pa.NativeFile) -> Iterator[pa.RecordBatch]:
    """Yield a file's rows in batches, with fewer rows per batch for wider rows. Batches never span row groups."""
    parquet_file = pq.ParquetFile(
        source, buffer_size=_READ_BUFFER_BYTES, pre_buffer=False
    )
    for index in range(parquet_file.num_row_groups):
        row_group = parquet_file.metadata.row_group(index)
        rows_per_batch = (
            row_group.num_rows
            * BATCH_BYTES.default
            // max(row_group.total_byte_size, 1)
        )
        yield from parquet_file.iter_batches(
            min(max(rows_per_batch, 1), _BATCH_ROWS), [index], use_threads=False
        )


def _null_count(row_groups: list[pq.RowGroupMetaData], column_index: int) -> int | None:
    """Sum a column's null counts across row groups, or return ``None`` if the writer omitted any of them."""
    column_stats = [
        row_group.column(column_index).statistics for row_group in row_groups
    ]
    return (
        sum(stats.null_count for stats in column_stats)
        if all(stats and stats.has_null_count for stats in column_stats)
        else None
    )


def _to_long_format(
    table_path: str, field_name: str, values: pa.Array, schema: pa.Schema
) -> pa.RecordBatch:
    spark_type = _to_spark_type(values.type)
    value_columns = {
        field: pa.nulls(len(values), schema.field(field).type)
        for field in VALUE_FIELDS.values()
    }
    value_columns[VALUE_FIELDS[spark_type]] = values
    label_columns = [
        pa.repeat(label, len(values)) for label in (table_path, field_name, spark_type)
    ]
    return pa.record_batch([*label_columns, *value_columns.values()], schema=schema)


def _to_spark_type(arrow_type: pa.DataType) -> str:
    return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
