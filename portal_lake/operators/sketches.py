"""Estimate field statistics using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from portal_lake.functions.conversion import convert
from portal_lake.functions.descriptor import declared_columns
from portal_lake.functions.evaluation import evaluate_once
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.operators.joins import Lookup
from portal_lake.operators.records import (
    FIELD_KEY,
    deduplicate_records,
    explode_record_cells,
    with_cells,
)

# 4,096 HyperLogLog registers, for a standard error of 1.6%.
_LOG2_REGISTERS = 12
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Tracking this many values keeps the count error below 0.2% of a field's cell count.
_TRACKED_VALUES = 1_000


def estimate_cardinalities(records: DataFrame) -> DataFrame:
    """Estimate each field's distinct count per dataset, and per portal by merging the same sketches."""
    sketch = F.hll_sketch_agg(F.xxhash64("cell_value"), _LOG2_REGISTERS)
    grains = F.array(
        _grain("dataset", F.col("dataset_id")), _grain("portal", F.lit("ALL"))
    )
    estimate = F.least(F.greatest(F.hll_sketch_estimate("sketch"), F.lit(1)), "cells")
    return (
        _group_with_hash_prefix(explode_record_cells(records), FIELD_KEY)
        .agg(F.count("*").alias("cells"), sketch.alias("sketch"))
        .select(F.inline(grains), "portal", "field_name", "cells", "sketch")
        .groupBy("grain", *FIELD_KEY)
        .agg(F.sum("cells").alias("cells"), F.hll_union_agg("sketch").alias("sketch"))
        .select("grain", *FIELD_KEY, "cells", estimate.alias("distinct_estimate"))
    )


def estimate_quantiles(descriptors: DataFrame, records: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max of every column declared as numeric."""
    numeric_columns = F.filter(
        declared_columns(F.col("raw_json")),
        lambda column: column["source_type"] == "number",
    )
    field_names = descriptors.select(
        *DATASET_KEY, F.array_distinct(numeric_columns["field_name"]).alias("names")
    )
    values = (
        with_cells(
            Lookup.of(field_names, DATASET_KEY).attach(
                deduplicate_records(records), count_in=records
            )
        )
        .select(
            *DATASET_KEY, "names", F.explode("cells").alias("field_name", "cell_value")
        )
        .where(F.array_contains("names", F.col("field_name")))
        .withColumn("value", evaluate_once(convert(F.col("cell_value"), "double")))
        .where(F.col("value").isNotNull())
    )
    return (
        _group_with_hash_prefix(values, FIELD_KEY)
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.percentile_approx(
                "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("_hash", "estimates")
    )


def estimate_frequent_values(
    records: DataFrame, share: float = 0.045, min_cells: int = 100
) -> DataFrame:
    """Find heavy hitters: values estimated to make up at least ``share`` of a field name's cells across all datasets."""
    if not 0.01 <= share <= 1:
        raise ValueError("share must be from 0.01 to 1; the sketch cannot resolve less")
    candidates = F.expr(
        f"approx_top_k(cell_value, {2 * int(1 / share)}, {_TRACKED_VALUES})"
    )
    return (
        _group_with_hash_prefix(explode_record_cells(records), ["field_name"])
        .agg(F.count("*").alias("cells"), candidates.alias("candidates"))
        .where(F.col("cells") >= min_cells)
        .select(
            "field_name",
            "cells",
            F.inline("candidates").alias("item", "count_estimate"),
        )
        .where(F.col("count_estimate") >= share * F.col("cells"))
        .select("field_name", "item", "cells", "count_estimate")
    )


def _group_with_hash_prefix(cells: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading ``_hash`` column to speed up sorting.

    With many sketches, Spark uses sort-based aggregation, which compares a short prefix of the leading key first.
    """
    return cells.groupBy(F.hash(*keys).alias("_hash"), *keys)


def _grain(name: str, dataset_id: Column) -> Column:
    return F.struct(F.lit(name).alias("grain"), dataset_id.alias("dataset_id"))
