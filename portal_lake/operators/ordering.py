"""Order-dependent computations on groups that may be too large for one task.

A regular window sends a whole group to one task. Here rows are range-partitioned into sorted slices of
similar size, regardless of group boundaries. The window runs within each slice, and per-slice summary
rows carry its state across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from portal_lake.operators.joins import with_group_aggregates
from portal_lake.workspace import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key (nulls lowest), reducing before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    # Spark sorts by the keys for this aggregate, which is fastest with the most selective key first.
    latest = df.groupBy(*reversed(keys)).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    )
    return latest.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into three steps: evaluate within a slice, summarize each slice, and combine."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the preceding rows of the group; 0 for the first row."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.sum,
        combine=lambda local_sum, offset: F.coalesce(local_sum, F.lit(0))
        + F.coalesce(offset, F.lit(0)),
    )


def preceding_count() -> SlicedWindowFunction:
    """Compute the zero-based row number within the group."""
    return preceding_sum(F.lit(1))


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum ``value`` over the preceding rows of the group; null for the first row."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.max(column).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        summary=F.max,
        combine=F.greatest,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the previous row; null for the first row. ``value`` must not be null."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.lag(column).over(window),
        summary=lambda column: F.max_by(column, "_sequence"),
        combine=F.coalesce,
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Get ``value`` from the next row; null for the last row. ``value`` must not be null."""
    return SlicedWindowFunction(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summary=lambda column: F.min_by(column, "_sequence"),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Ordered:
    """Rows sorted within groups and materialized as range-partitioned slices."""

    sliced: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Ordered":
        """Eagerly sort ``df``. ``order_by`` must have no ties within a group; with no keys, all rows form one group."""
        sliced = (
            df.repartitionByRange(*keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_sequence": F.monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries come from sampling, so materialize the slices before anything depends on them.
        return cls(materialize(sliced), tuple(keys))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_sequence")

    def with_running(self, **columns: SlicedWindowFunction) -> "Ordered":
        """Add one window function column per keyword argument."""
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy("_sequence")
        local_values = {
            name: func.over(func.value, slice_window) for name, func in columns.items()
        }
        local_results = self.sliced.withColumns(local_values)
        # Only a slice's first and last groups can cross a boundary, so this broadcasts at most two rows per slice.
        boundary_state = F.broadcast(self._borders(columns))
        joined = local_results.join(
            boundary_state, F.struct(*self.keys, "_slice") == F.col("_border"), "left"
        )
        combined = {
            name: func.combine(F.col(name), F.col(f"_carried.{name}"))
            for name, func in columns.items()
        }
        return replace(
            self, sliced=joined.withColumns(combined).drop("_border", "_carried")
        )

    def _borders(self, columns: dict[str, SlicedWindowFunction]) -> DataFrame:
        """For groups that span multiple slices, compute the state carried into each slice from the others."""
        window = (
            Window.partitionBy(F.struct(*self.keys))
            if self.keys
            else Window.partitionBy(F.col("_slice") < 0)
        )
        summaries = self.sliced.groupBy(*self.keys, "_slice").agg(
            *(func.summary(func.value).alias(name) for name, func in columns.items())
        )
        carried = (
            func.over(F.col(name), window.orderBy("_slice")).alias(name)
            for name, func in columns.items()
        )
        return (
            summaries.select(
                F.struct(*self.keys, "_slice").alias("_border"),
                F.struct(*carried).alias("_carried"),
                F.count("*").over(window).alias("_slices"),
            )
            .where(F.col("_slices") > 1)
            .drop("_slices")
        )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median per group without holding a group's values in one task, as Spark's built-in does."""
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    ranked = (
        Ordered.of(counts, keys, [value_col])
        .with_running(_below=preceding_sum(F.col("_count")))
        .rows
    )
    lower_bound = 2 * F.col("_below")
    upper_bound = 2 * (F.col("_below") + F.col("_count"))
    return (
        with_group_aggregates(ranked, keys, F.sum("_count").alias("_total"))
        .where(F.col("_total").between(lower_bound, upper_bound))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
