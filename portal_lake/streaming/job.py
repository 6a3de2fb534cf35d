"""Base class for streaming jobs, providing checkpointing in the lake and backfills from a table.

No job sets a watermark, because late rows must never be dropped. Each job's micro-batch writes
are idempotent and order-independent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from portal_lake.sources.lake import Lake
from portal_lake.workspace import scratch_scope

# Without a watermark, state is never evicted, so store it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MAX_BYTES_PER_BATCH = 64 * 1024**3


class StreamJob(ABC):
    """A streaming query whose tables and checkpoint are stored under ``streams/{name}/``."""

    name: str

    def __init__(self, lake: Lake):
        self.lake = lake
        self.key = f"streams/{self.name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Must be idempotent, as the same batch is retried after a failure."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, it processes all available data and then stops."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.lake.spark):
                self.store(batch_df, batch_id)

        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
            .option(
                "checkpointLocation", self.lake.folder.uri(f"{self.key}/checkpoint")
            )
            .trigger(**(trigger or {"availableNow": True}))
        )
        spark = stream_df.sparkSession
        parallelism = str(spark.sparkContext.defaultParallelism)
        with _apply_default_conf(
            spark,
            {**_STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": parallelism},
        ):
            return writer.start()

    def replay(self, df: DataFrame, num_partitions: int = 3) -> None:
        """Backfill from ``df`` by moving one partition at a time into an input folder and restarting the query.

        Rows are hash-partitioned on their first column, so they arrive in no particular order.
        """
        input_key = f"{self.key}/inbox"
        with self.lake.draft() as draft:
            partition_value = F.format_string(
                f"{draft.run}-%d",
                F.pmod(F.xxhash64(df.columns[0]), F.lit(num_partitions)),
            )
            df.withColumn("delivery", partition_value).write.partitionBy(
                "delivery"
            ).parquet(draft.folder.uri(input_key))
            for partition_path in sorted(
                entry.path
                for entry in draft.folder.entries(input_key)
                if not entry.is_file
            ):
                draft.promote(partition_path)
                stream_df = (
                    self.lake.spark.readStream.schema(df.schema)
                    .options(
                        recursiveFileLookup=True,
                        maxBytesPerTrigger=_MAX_BYTES_PER_BATCH,
                    )
                    .parquet(self.lake.folder.pattern(input_key))
                )
                self.start(stream_df).awaitTermination()


@contextmanager
def _apply_default_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not configured. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
