"""Test that skew-aware operators match Spark's built-in joins and windows while balancing partitions."""

import random
import statistics

import pytest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portal_lake.operators import ordering
from portal_lake.operators.joins import Lookup, salted_join, tiled_join
from portal_lake.operators.ordering import Ordered, exact_median
from portal_lake.settings import BROADCAST_BYTES
from portal_lake.sources.files import partition_files
from tests.helpers import configured, make_df, collect_sorted_rows

NUM_ROWS = 1_500


@pytest.fixture
def skewed(spark: SparkSession) -> DataFrame:
    """Return a DataFrame where over half the rows share a hot key and some keys are null."""
    rng = random.Random(0)
    keys = ["hot"] * 25 + [None] + [f"k{index}" for index in range(20)]
    rows = [
        (rng.choice(keys), position, rng.randrange(30)) for position in range(NUM_ROWS)
    ]
    return make_df(spark, "key string, place int, value int", rows)


@pytest.fixture
def labels(spark: SparkSession) -> DataFrame:
    return make_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
    )


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        size
        for [size] in collect_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_builtin_join(skewed, labels, as_if_large, how):
    assert collect_sorted_rows(
        salted_join(skewed, labels, ["key"], how)
    ) == collect_sorted_rows(skewed.join(labels, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(skewed, labels, as_if_large):
    assert max_partition_fraction(skewed.join(labels, "key", "left")) > 0.5
    assert max_partition_fraction(salted_join(skewed, labels, ["key"], "left")) < 0.3


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, labels, as_if_large
):
    duplicates_df = spark.range(NUM_ROWS, numPartitions=48).select(
        F.lit("hot").alias("key")
    )
    assert max_partition_fraction(salted_join(duplicates_df, labels, ["key"])) < 0.3


def test_salted_join_partitioning_ignores_array_element_order(
    skewed, labels, as_if_large
):
    def get_partition_assignments(*columns: str) -> list[tuple]:
        joined_df = salted_join(
            skewed.withColumn("gathered", F.array(*columns)), labels, ["key"]
        )
        return collect_sorted_rows(joined_df.select("place", F.spark_partition_id()))

    assert get_partition_assignments("place", "value") == get_partition_assignments(
        "value", "place"
    )


def test_tiled_join_distributes_key_skewed_on_both_sides(skewed, as_if_large):
    left_df = skewed.where("place < 100").select("key", "place")
    right_df = skewed.where("place >= 1400").select("key", "value")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_lookup_is_broadcast_only_when_measured_size_is_below_threshold(spark):
    compressible_df = spark.range(2_000).withColumn("text", F.lit("x" * 1_000))
    with configured(spark, {BROADCAST_BYTES.key: "1000000"}):
        assert Lookup.of(compressible_df.where("id < 100"), ["id"]).is_small
        assert not Lookup.of(compressible_df, ["id"]).is_small


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_across_slices_match_window_functions(skewed, as_if_large, keys):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.withColumns(
        {
            "rank": F.row_number().over(window) - 1,
            "total": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
            "highest": F.max(value).over(preceding_window),
            "last": F.lag(value).over(window),
            "next": F.lead(value).over(window),
        }
    )
    ordered = Ordered.of(skewed, keys, ["place"]).with_running(
        rank=ordering.preceding_count(),
        total=ordering.preceding_sum(value),
        highest=ordering.preceding_max(value),
        last=ordering.lag(value),
        next=ordering.lead(value),
    )
    assert ordered.sliced.select("_slice").distinct().count() == 8
    assert collect_sorted_rows(ordered.rows) == collect_sorted_rows(expected_df)


def test_partition_files_balances_by_size_rather_than_file_count(spark, as_if_large):
    file_sizes = [
        (f"file-{index:04d}", 100_000 if index < 30 else 10) for index in range(1_000)
    ]
    partitioned_df = partition_files(
        make_df(spark, "object_key string, size_bytes bigint", file_sizes)
    )
    assert collect_sorted_rows(partitioned_df) == file_sizes
    assert max(
        collect_sorted_rows(
            partitioned_df.groupBy(F.spark_partition_id()).sum("size_bytes"),
            "sum(size_bytes)",
        )
    ) < (600_000,)


def test_median_is_exact(skewed, as_if_large):
    rows = collect_sorted_rows(skewed.dropna(), "key", "value")
    expected = {
        key: statistics.median(value for row_key, value in rows if row_key == key)
        for key, _ in set(rows)
    }
    assert (
        dict(
            collect_sorted_rows(
                exact_median(skewed.dropna(), ["key"], "value", "median")
            )
        )
        == expected
    )
