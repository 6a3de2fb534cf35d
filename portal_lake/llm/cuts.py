"""Merge the half-open ranges to remove from a document and compute the ranges that remain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.operators.joins import Lookup


def with_cuts(df: DataFrame, ranges: DataFrame, *keys: str) -> DataFrame:
    """Add a ``cuts`` column of each row's sorted ``start, stop`` ranges, merging overlapping or adjacent ones."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        ranges.select(
            *keys,
            "start",
            "stop",
            F.coalesce(F.col("start") > prev_max_stop, F.lit(True)).alias("opens")
        )
        .withColumn("cut", F.count_if("opens").over(window))
        .groupBy(*keys, "cut")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "range"
            )
        )
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("range")).alias("cuts"))
    )
    return (
        Lookup.of(merged, keys)
        .attach(df, "left")
        .withColumn("cuts", F.coalesce("cuts", F.array()))
    )


def remaining_ranges(cuts: Column, length: Column) -> Column:
    """Return the ranges outside ``cuts``, each as a 1-based ``position`` and a ``length`` that may be 0."""
    return F.zip_with(
        F.array_prepend(cuts["stop"], 0),
        F.array_append(cuts["start"], length),
        lambda start, stop: F.struct(
            (start + 1).alias("position"), (stop - start).alias("length")
        ),
    )
