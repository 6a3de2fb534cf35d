"""Skew-resistant joins that keep partitions balanced when one key holds a large share of the rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.settings import (
    BROADCAST_BYTES,
    MATCHES_PER_TILE,
    ROWS_PER_SALT,
    SHUFFLE_PARTITIONS,
)
from portal_lake.workspace import materialize_with_sizes

SALT_COLUMN = "_salt"

# Limit a salt bucket to 1/N of an average partition, so a few can land in the same one without causing skew.
_SALTS_PER_PARTITION = 8
# Types whose values can depend on input order, and so can differ between task attempts.
_UNSTABLE_TYPE_PATTERN = re.compile("array<|map<|double|float")


@dataclass(frozen=True)
class Lookup:
    """A materialized table with few rows per key, for joining to DataFrames whose keys may be skewed."""

    rows: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Eagerly materialize ``df`` and measure its size, uncompressed since that is how a broadcast holds it."""
        materialized, sizes = materialize_with_sizes(df, compressed=False)
        return cls(
            materialized, tuple(keys), sum(sizes) <= BROADCAST_BYTES.of(df.sparkSession)
        )

    def where(self, condition: Column) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        """Select the join keys and ``columns``."""
        return replace(self, rows=self.rows.select(*self.keys, *columns))

    def attach(
        self, df: DataFrame, how: str = "inner", count_in: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to this lookup, using a broadcast join if the lookup is small, else :func:`salted_join`."""
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(self.keys), how)
        return salted_join(df, self.rows, self.keys, how, count_in)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting each hot key in proportion to its row count.

    Only lookup rows for hot keys are replicated; the rows of any other key stay in a single partition.
    Hot keys are detected in an extra pass over ``df``. Pass ``count_in`` to scan a cheaper DataFrame with
    a similar key distribution instead.
    """
    salted_df, replicated_lookup = salt_join_inputs(df, lookup, keys, count_in)
    return salted_df.join(
        replicated_lookup.hint("merge"), [*keys, SALT_COLUMN], how
    ).drop(SALT_COLUMN)


def salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_in: DataFrame | None = None,
    salt_by: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a :func:`salted_join`. Rows with equal keys and ``salt_by`` share a salt."""
    hot_keys = _find_hot_keys(df if count_in is None else count_in, keys)
    salt = (
        _deterministic_salt(df, "_salts")
        if salt_by is None
        else F.pmod(F.xxhash64(salt_by), "_salts")
    )
    salted_df = (
        _with_salt_counts(df, hot_keys, keys)
        .withColumn(SALT_COLUMN, salt)
        .drop("_salts")
    )
    return salted_df, _with_salt_counts(lookup, hot_keys, keys).withColumn(
        SALT_COLUMN, _explode_salts("_salts")
    ).drop("_salts")


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join on keys that may be skewed on both sides.

    The cross product for each hot key is split into tiles of bounded size that are joined independently.
    Both sides are read more than once, so pass materialized DataFrames.
    """
    grid_rows = _count_tiles_per_key(left, keys, "_rows")
    grid_cols = _count_tiles_per_key(right, keys, "_columns")

    def with_grid_size(df: DataFrame) -> DataFrame:
        return grid_cols.attach(
            grid_rows.attach(df, "left"), "left", count_in=df
        ).fillna(1, ["_rows", "_columns"])

    tile_keys = [*keys, "_row", "_column"]
    left_tiles = with_grid_size(left).select(
        *left.columns,
        _deterministic_salt(left, "_rows").alias("_row"),
        _explode_salts("_columns").alias("_column")
    )
    right_tiles = with_grid_size(right).select(
        *right.columns,
        _explode_salts("_rows").alias("_row"),
        _deterministic_salt(right, "_columns").alias("_column")
    )
    # Use a fixed partition count: Spark sizes tasks by their input, but the output can be far larger.
    num_partitions = SHUFFLE_PARTITIONS.of(left.sparkSession)
    return (
        left_tiles.repartition(num_partitions, *tile_keys)
        .join(right_tiles.hint("merge"), tile_keys)
        .drop("_row", "_column")
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    ``df`` is read twice, and its keys must not be null.
    """
    return Lookup.of(df.groupBy(*keys).agg(*aggregates), keys).attach(df)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return salt counts for keys that need several salts. Each exceeds a fixed share of rows, so there are few."""
    spark = df.sparkSession
    key_counts = df.groupBy(F.xxhash64(*keys).alias("_key_hash")).count()
    bucket_size = key_counts.agg(F.sum("count")).scalar() / (
        _SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark)
    )
    salt_count = F.ceil(
        F.col("count") / F.greatest(bucket_size, F.lit(ROWS_PER_SALT.of(spark)))
    )
    return key_counts.select("_key_hash", salt_count.alias("_salts")).where(
        "_salts > 1"
    )


def _count_tiles_per_key(df: DataFrame, keys: Sequence[str], output_col: str) -> Lookup:
    """Return the keys that span multiple tiles on this side of the join, with the tile count in ``output_col``."""
    tile_count = F.ceil(
        F.count("*") / isqrt(MATCHES_PER_TILE.of(df.sparkSession))
    ).alias(output_col)
    return Lookup.of(
        df.groupBy(*keys).agg(tile_count).where(F.col(output_col) > 1), keys
    )


def _with_salt_counts(
    df: DataFrame, salt_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        df.withColumn("_key_hash", F.xxhash64(*keys))
        .join(F.broadcast(salt_counts), "_key_hash", "left")
        .select(*df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts"))
    )


def _deterministic_salt(df: DataFrame, count_col: str) -> Column:
    """Compute a retry-safe salt from the row's content and, to spread duplicate rows, its partition ID."""
    stable_cols = [
        name
        for name, data_type in df.dtypes
        if not _UNSTABLE_TYPE_PATTERN.search(data_type)
    ]
    return F.when(
        F.col(count_col) > 1,
        F.pmod(F.xxhash64(F.spark_partition_id(), *stable_cols), count_col),
    ).otherwise(0)


def _explode_salts(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))
