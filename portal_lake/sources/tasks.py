"""Helpers for running I/O, such as requests and file operations, over the rows of a DataFrame."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portal_lake.settings import BATCH_BYTES

_BATCH_ROWS = 2_000


def create_single_row_df(spark: SparkSession, **values: str | int) -> DataFrame:
    """Create a single-row DataFrame with a literal column for each keyword argument."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` while limiting off-heap memory use, since executors have little memory overhead.

    Sets the session's Arrow batch byte limit unless one is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES.key, conf.get(BATCH_BYTES.key, str(BATCH_BYTES.default)))

    def apply_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release, schema)


def batch_by_weight[T](
    items: Iterable[T], get_weight: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group ``items`` into batches, ending each batch as soon as its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += get_weight(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def flat_map(
    df: DataFrame,
    func: Callable[[dict], Iterable[dict]],
    schema: str | StructType,
    count_rows: Callable[[dict], int] = lambda result: 1,
) -> DataFrame:
    """Apply ``func`` to each row and stream the rows it yields back to Spark.

    ``count_rows`` returns the number of data rows in a result, so large results do not accumulate in one batch.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        for chunk in batch_by_weight(results, count_rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return map_batches(df, process_partition, schema)


def for_each(df: DataFrame, func: Callable[[dict], None], num_threads: int = 1) -> None:
    """Call ``func`` on each row, using up to ``num_threads`` threads per task."""

    def process_batch(batch: list[dict]) -> None:
        with ThreadPoolExecutor(num_threads) as pool:
            list(
                pool.map(
                    lambda offset: list(map(func, batch[offset::num_threads])),
                    range(num_threads),
                )
            )

    for_each_batch(df, process_batch)


def for_each_batch(df: DataFrame, func: Callable[[list[dict]], None]) -> None:
    """Call ``func`` on each batch of rows. Spark retries failed tasks, so ``func`` must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            func(batch.to_pylist())
        return iter(())

    execute(map_batches(df, process_partition, "done boolean"))


def execute(df: DataFrame) -> None:
    """Evaluate ``df`` for its side effects and discard the output."""
    df.write.format("noop").mode("overwrite").save()


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism. Useful when rows are small but expensive to process."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_across_cores` to a scan with fewer partitions than cores. Larger scans are not shuffled."""
    return (
        repartition_across_cores(df)
        if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def runs(keys: pa.Array) -> Iterator[tuple[str, slice]]:
    """Return a ``(key, slice)`` pair for each run of consecutive equal ``keys``."""
    encoded = pc.run_end_encode(keys)
    slices = (
        slice(start, stop)
        for start, stop in pairwise([0, *encoded.run_ends.to_pylist()])
    )
    return zip(encoded.values.to_pylist(), slices, strict=True)
