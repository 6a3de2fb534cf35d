"""Size thresholds read from the session config and tunable with ``--conf``. They do not affect results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size for broadcasting a lookup table; larger tables use a salted join.
BROADCAST_BYTES = Setting("spark.portal_lake.broadcastBytes", 32 * MIB)

# Keys with at most this many rows are never salted, regardless of their share of the total row count.
ROWS_PER_SALT = Setting("spark.portal_lake.rowsPerSalt", 20_000)

# Matching row pairs per tile when a join key is skewed on both sides.
MATCHES_PER_TILE = Setting("spark.portal_lake.matchesPerTile", 250_000)

# Input file bytes read per task.
BYTES_PER_TASK = Setting("spark.portal_lake.bytesPerTask", 512 * MIB)

# Bytes per Arrow batch transferred between the JVM and Python. Each Python worker holds several copies of a batch.
BATCH_BYTES = Setting("spark.sql.execution.arrow.maxBytesPerBatch", 3 * MIB)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
