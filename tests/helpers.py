"""Helpers for building small test inputs and comparing results against reference SQL."""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from portal_lake.operators.datasets import list_datasets
from portal_lake.operators.joins import Lookup
from portal_lake.settings import (
    BROADCAST_BYTES,
    BYTES_PER_TASK,
    MATCHES_PER_TILE,
    ROWS_PER_SALT,
)
from portal_lake.sources.folder import Folder
from portal_lake.sources.inputs import INPUT_SCHEMAS
from portal_lake.sources.lake import Lake

PORTAL = "data.test.example"

# Force small inputs through the large-scale code paths: no broadcast joins, salted keys, many partitions.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: "-1",
    ROWS_PER_SALT.key: "9",
    MATCHES_PER_TILE.key: "9",
    BYTES_PER_TASK.key: "500000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_COLUMN_METADATA_BY_TYPE = {
    "bigint": {"dataTypeName": "number", "cachedContents": {"top": [{"item": "1"}]}},
    "double": {"dataTypeName": "number"},
    "timestamp_ntz": {"dataTypeName": "date"},
    "boolean": {"dataTypeName": "boolean"},
    "string": {"dataTypeName": "text"},
}


class FakeObjectStoreFolder(Folder):
    """A local folder with object store semantics: files can be renamed, but directories cannot."""

    renames_folders = False

    def _make_parent(self, key: str) -> None:
        Path(self.uri(key).removeprefix("file://")).parent.mkdir(
            parents=True, exist_ok=True
        )


def descriptor(
    dataset_id: str, fields: dict[str, str] | None = None, **members: object
) -> str:
    """Build descriptor JSON whose columns resolve to the Spark types given in ``fields``."""
    columns = [
        {"fieldName": name, **_COLUMN_METADATA_BY_TYPE[spark_type]}
        for name, spark_type in (fields or {}).items()
    ]
    return json.dumps(
        {
            "id": dataset_id,
            "name": f"Title of {dataset_id}",
            "columns": columns,
            **members,
        }
    )


def make_arrow_table(schema: str, rows: list[tuple] | list[dict]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a DDL string or an input table name. Missing keys become null."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: list[tuple] | list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def make_dataset_lookup(spark: SparkSession, *descriptors: str) -> Lookup:
    """Build a dataset lookup from descriptors that all belong to the test portal."""
    rows = [
        {
            "dataset_id": json.loads(raw_json)["id"],
            "portal": PORTAL,
            "raw_json": raw_json,
        }
        for raw_json in descriptors
    ]
    return list_datasets(make_df(spark, "datasets", rows))


def make_api_page_row(
    request_id: int,
    dataset_id: str,
    offset: int,
    page: str | list | None,
    status: int | None = 200,
) -> dict:
    """Build an ``api_pages`` row. ``page`` is treated as JSON if it is a string, otherwise as CSV."""
    content_type, column = (
        ("json", "json_body") if isinstance(page, str) else ("csv", "csv_rows")
    )
    request = {
        "request_id": request_id,
        "dataset_id": dataset_id,
        "page_offset": offset,
        "page_limit": 10,
    }
    response = {"content_type": content_type, "http_status": status, column: page}
    return {**request, **response, "requested_at": datetime(2024, 3, 30)}


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def write_files(lake: Lake, files: dict[str, str | bytes]) -> None:
    for key, content in files.items():
        lake.folder.write(
            key, content.encode() if isinstance(content, str) else content
        )


def files_in(lake: Lake, prefix: str) -> dict[str, bytes]:
    """Return the contents of every file under ``prefix``, keyed by relative path."""
    paths = [
        entry.path
        for entry in lake.folder.entries(prefix, recursive=True)
        if entry.is_file
    ]
    return {path.removeprefix(f"{prefix}/"): lake.folder.read(path) for path in paths}


def dataset_table_path(dataset_id: str) -> str:
    return f"delta/{PORTAL}/{dataset_id}"


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def run_sql(query: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, query: str, data_dir: Path) -> None:
    """Assert that the schema and rows match the query's. Doubles use a tolerance because summation order varies."""
    expected = run_sql(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ], expected_schema
    actual_rows = collect_sorted_rows(actual_df)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first so that floating-point rounding cannot reorder rows."""
    non_float_keys = [
        _value_sort_key(None if isinstance(value, float) else value) for value in row
    ]
    return non_float_keys + [_value_sort_key(value) for value in row]


def _value_sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    return (1, repr(value) if isinstance(value, list | dict) else value)
