"""Arrow and NumPy helpers for processing data in size-bounded batches on Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portal_lake.settings import MIB, SHUFFLE_PARTITIONS
from portal_lake.sources.tasks import map_batches

# Small enough for the arrays derived from a chunk to fit in one core's CPU cache.
CHUNK_BYTES = MIB

Columns = dict[str, pa.Array | np.ndarray | Sequence]
BatchTransform = Callable[[pa.RecordBatch], Columns]


def map_texts(
    df: DataFrame,
    transform: BatchTransform,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to chunks of whole rows with about ``chunk_bytes`` of ``text``, which must be non-null."""
    return _map_chunks(
        df, lambda batches: text_chunks(batches, chunk_bytes), transform, schema
    )


def map_buckets(
    df: DataFrame, keys: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` to batches of whole buckets, sorted by integer ``keys``. Callers must limit bucket size."""
    # Fix the partition count: Spark sizes tasks by bytes, which underestimates the work per bucket.
    num_partitions = SHUFFLE_PARTITIONS.of(df.sparkSession)
    return map_groups(df.repartition(num_partitions, *keys), keys, transform, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], transform: BatchTransform, schema: str
) -> DataFrame:
    """Apply ``transform`` as in :func:`map_buckets`, but within the existing partitions of ``df``."""
    return _map_chunks(
        df.sortWithinPartitions(*keys),
        lambda batches: _rebatch_by_group(batches, keys),
        transform,
        schema,
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        yield from (
            batch[start:stop]
            for start, stop in pairwise(run_bounds(starts // chunk_bytes))
        )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert each text to a UTF-8 ``bytes`` object."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> Iterator[str]:
    """Decode each text, substituting the replacement character for invalid UTF-8."""
    return (text.decode(errors="replace") for text in as_bytes(texts))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of the texts and a zero-copy view of their data buffer."""
    values = texts.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from the slices between consecutive ``bounds``, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def _map_chunks(
    df: DataFrame,
    rebatch: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    transform: BatchTransform,
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(filter(len, batches)):
            yield from pa.Table.from_pydict(transform(chunk), arrow_schema).to_batches()

    return map_batches(df, transform_batches, schema)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= CHUNK_BYTES:
            combined = pa.concat_batches(buffered)
            last_group_start = run_bounds(*(combined[key].to_numpy() for key in keys))[
                -2
            ]
            buffered = [combined[last_group_start:]]
            if last_group_start:
                yield combined[:last_group_start]
    if buffered:
        yield pa.concat_batches(buffered)
