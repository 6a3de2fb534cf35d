"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from portal_lake.sources.folder import Folder, OwnedFolder

_WORKSPACE_DIR = "portal-lake"
_SCRATCH_DIR = f"{_WORKSPACE_DIR}/scratch"

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
_UNCOMPRESSED_OPTIONS = {"compression": "none", "parquet.enable.dictionary": "false"}

_scoped_scratch: ContextVar[Folder | None] = ContextVar("scoped_scratch", default=None)


def new_output_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique URI in the shared directory for output that persists after the process exits."""
    return Folder.at(spark, _get_shared_location(spark)).uri(
        f"{_WORKSPACE_DIR}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def materialize(rows: DataFrame, codec: str = "snappy") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it back.

    The result survives executor loss, supports column pruning, and gives the planner accurate size statistics
    instead of estimates (e.g. after ``explode`` or a Python UDF). Scratch tables are deleted on process exit.
    """
    return _store(rows, _NO_SUCCESS_MARKER_OPTIONS | {"compression": codec})[0]


def materialize_with_sizes(
    rows: DataFrame, compressed: bool = True
) -> tuple[DataFrame, list[int]]:
    """Like :func:`materialize`, but also return the size in bytes of each written partition."""
    materialized_df, folder, key = _store(
        rows,
        (
            _NO_SUCCESS_MARKER_OPTIONS
            if compressed
            else _NO_SUCCESS_MARKER_OPTIONS | _UNCOMPRESSED_OPTIONS
        ),
    )
    return materialized_df, [file.size for file in folder.data_files(key)]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Intended for long-running processes."""
    scratch = OwnedFolder(Folder.at(spark, _get_shared_location(spark)), _SCRATCH_DIR)
    reset_token = _scoped_scratch.set(scratch.folder)
    try:
        yield
    finally:
        _scoped_scratch.reset(reset_token)
        scratch.remove()


def _store(rows: DataFrame, options: dict[str, str]) -> tuple[DataFrame, Folder, str]:
    spark, key = rows.sparkSession, uuid.uuid4().hex
    folder = _scoped_scratch.get() or _get_process_scratch_folder(
        spark, _get_shared_location(spark)
    )
    rows.write.options(**options).parquet(folder.uri(key))
    return spark.read.schema(rows.schema).parquet(folder.pattern(key)), folder, key


@cache
def _get_process_scratch_folder(spark: SparkSession, location: str) -> Folder:
    scratch = OwnedFolder(Folder.at(spark, location), _SCRATCH_DIR)
    atexit.register(scratch.remove)
    return scratch.folder


def _get_shared_location(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location is not None:
        return location
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_WORKSPACE_DIR}-"))
    return sc.getCheckpointDir()
