"""Discover candidate keys: the fields and field pairs that uniquely identify the rows of each dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.operators.joins import Lookup
from portal_lake.operators.profiling import field_statistics
from portal_lake.operators.records import parse_records
from portal_lake.workspace import materialize

_PAIR_KEY = (*DATASET_KEY, "first", "second")


def find_candidate_keys(records: DataFrame) -> DataFrame:
    """Find minimal candidate keys of one or two fields. A key is unique and populated in every record.

    Most pairs are pruned by field statistics alone, and most of the rest by checking the few records
    that share one field's most frequent value. Only the remaining pairs are checked against all records.
    """
    parsed = materialize(parse_records(records).where(F.size("cells") > 0))
    complete_fields = field_statistics(
        parsed,
        F.max("occurrences").alias("most_repeats"),
        F.max_by("cell_value", "occurrences").alias("commonest"),
    ).where((F.col("filled") == F.col("records")) & (F.col("records") >= 2))

    pairs = _find_candidate_pairs(complete_fields.where(F.col("most_repeats") > 1))
    pairs = _filter_unique_pairs(
        pairs, parsed, among=F.col("cells")[F.col("first")] == F.col("commonest")
    )
    pairs = _filter_unique_pairs(pairs, parsed, among=F.lit(True))

    single_field_keys = complete_fields.where(F.col("most_repeats") == 1).select(
        *DATASET_KEY,
        F.col("field_name").alias("first"),
        F.col("field_name").alias("second"),
        "records",
    )
    return single_field_keys.unionByName(pairs.drop("commonest")).select(
        *DATASET_KEY,
        F.least("first", "second").alias("field_a"),
        F.greatest("first", "second").alias("field_b"),
        F.when(F.col("first") == F.col("second"), 1).otherwise(2).alias("key_size"),
        "records",
    )


def _find_candidate_pairs(field_stats: DataFrame) -> DataFrame:
    """Return the pairs in which each field's cardinality is at least the other's highest value frequency.

    Every record contains all these fields, so the list collected per dataset is bounded by one record's width.
    """
    stats_struct = F.struct(
        "most_repeats", "field_name", "distinct_values", "commonest"
    )

    def can_form_key(other: Column) -> Column:
        first = F.col("field")
        return (
            (first < other)
            & (first["most_repeats"] <= other["distinct_values"])
            & (other["most_repeats"] <= first["distinct_values"])
        )

    return (
        field_stats.groupBy(*DATASET_KEY, "records")
        .agg(F.collect_list(stats_struct).alias("fields"))
        .withColumn("field", F.explode("fields"))
        .select(
            *DATASET_KEY,
            F.col("field.field_name").alias("first"),
            F.explode(F.filter("fields", can_form_key)["field_name"]).alias("second"),
            "field.commonest",
            "records",
        )
    )


def _filter_unique_pairs(
    pairs: DataFrame, records: DataFrame, among: Column
) -> DataFrame:
    """Keep pairs that are unique in the records matching ``among``, which cannot reference a pair's second field."""
    grouped = pairs.groupBy(*DATASET_KEY, "first", "commonest", "records").agg(
        F.collect_list("second").alias("seconds")
    )
    pair_lookup = Lookup.of(grouped, DATASET_KEY)

    def explode_pairs(df: DataFrame) -> DataFrame:
        return df.withColumn("second", F.explode("seconds")).drop("seconds")

    values = (
        F.col("cells")[F.col(name)].alias(f"{name}_value")
        for name in ("first", "second")
    )
    value_counts = (
        explode_pairs(pair_lookup.attach(records).where(among))
        .groupBy(*_PAIR_KEY, *values)
        .count()
    )
    non_unique_pairs = (
        value_counts.where(F.col("count") > 1).select(*_PAIR_KEY).distinct()
    )
    return explode_pairs(pair_lookup.rows).join(
        non_unique_pairs, list(_PAIR_KEY), "anti"
    )
