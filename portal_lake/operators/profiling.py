"""Compute exact statistics for every field of every dataset.

Cells are pre-aggregated by value to mitigate skew: a hot dataset is partitioned by its values, and a
hot value is combined on the map side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.functions.conversion import convert, is_invalid, is_missing, wider_type
from portal_lake.functions.descriptor import declared_columns, declared_names
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.operators.joins import Lookup
from portal_lake.operators.records import (
    FIELD_KEY,
    deduplicate_records,
    parse_records,
    explode_record_cells,
    with_cells,
)
from portal_lake.workspace import materialize

# Candidate types for inference, narrowest first, mapped to their bits in the type bitmask.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "timestamp_ntz": 8}


def field_statistics(parsed: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``filled``, ``distinct_values``, the dataset's ``records`` count and ``aggregates`` per field.

    The aggregates run over one row per distinct ``cell_value``, with its count in ``occurrences``.
    """
    # Append a sentinel cell with a null name to each record to count records in the same pass.
    cells = F.array_append(
        F.map_entries("cells"), F.lit(None).cast("struct<key: string, value: string>")
    )
    value_counts = (
        parsed.select(*DATASET_KEY, F.inline(cells).alias("field_name", "cell_value"))
        .groupBy(*FIELD_KEY, "cell_value")
        .agg(F.count("*").alias("occurrences"))
    )
    counts = F.sum("occurrences").alias("filled"), F.count("*").alias("distinct_values")
    field_stats = materialize(
        value_counts.groupBy(*FIELD_KEY).agg(*counts, *aggregates)
    )
    record_counts = field_stats.where(F.col("field_name").isNull()).select(
        *DATASET_KEY, F.col("filled").alias("records")
    )
    return field_stats.where(F.col("field_name").isNotNull()).join(
        record_counts, list(DATASET_KEY)
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Compute each field's non-null, missing and distinct counts, lexicographic min and max, and maximum length."""
    statistics = field_statistics(
        parse_records(records),
        F.min("cell_value").alias("smallest"),
        F.max("cell_value").alias("largest"),
        F.max(F.length("cell_value")).alias("max_length"),
    )
    missing = (F.col("records") - F.col("filled")).alias("missing")
    return statistics.select(
        *FIELD_KEY,
        "filled",
        missing,
        "distinct_values",
        "smallest",
        "largest",
        "max_length"
    )


def top_values(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent values of each field, breaking ties in ascending lexicographic order."""
    # Spark also applies the rank limit before the window shuffle, so no task receives all of a field's values.
    rank_window = Window.partitionBy(*FIELD_KEY).orderBy(F.desc("item_count"), "item")
    return (
        explode_record_cells(records)
        .groupBy(*FIELD_KEY, F.col("cell_value").alias("item"))
        .agg(F.count("*").alias("item_count"))
        .select(
            *FIELD_KEY,
            F.row_number().over(rank_window).alias("place"),
            "item",
            "item_count"
        )
        .where(F.col("place") <= top_n)
    )


def infer_types(records: DataFrame) -> DataFrame:
    """Infer the narrowest type compatible with all values of each field. Codes with leading zeros remain strings."""
    compatible_types = (
        F.when(F.col("types").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    )
    return (
        explode_record_cells(records)
        .withColumn("types", _compatible_type_mask(F.trim("cell_value")))
        .groupBy(*FIELD_KEY)
        .agg(F.count("types").alias("usable_values"), F.bit_and("types").alias("types"))
        .select(
            *FIELD_KEY,
            "usable_values",
            F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type")
        )
    )


def find_undeclared_fields(descriptors: DataFrame, records: DataFrame) -> DataFrame:
    """Find populated fields that are missing from the descriptor and are therefore dropped on publish.

    ``declared_as`` holds a declared name that differs only in case, if there is one.
    """
    declared = descriptors.select(
        *DATASET_KEY, F.array_compact(declared_names(F.col("raw_json"))).alias("names")
    )
    populated_fields = (
        explode_record_cells(records)
        .groupBy(*FIELD_KEY)
        .agg(F.count("*").alias("cells"))
    )
    declared_as = F.get(
        F.filter("names", lambda name: F.lower(name) == F.lower("field_name")), 0
    )
    return (
        Lookup.of(declared, DATASET_KEY)
        .attach(populated_fields, count_in=records)
        .where(~F.array_contains("names", F.col("field_name")))
        .select(*FIELD_KEY, "cells", declared_as.alias("declared_as"))
    )


def check_type_conformance(descriptors: DataFrame, records: DataFrame) -> DataFrame:
    """Validate all values of each non-string column against its declared type, suggesting a wider type if any fail."""
    indexed_columns = F.transform(
        declared_columns(F.col("raw_json")),
        lambda column, index: column.withField("ordinal", index + 1).dropFields(
            "source_type", "sample_size"
        ),
    )
    non_string_columns = F.filter(
        indexed_columns, lambda column: column["spark_type"] != "string"
    )
    schemas = Lookup.of(
        descriptors.select(*DATASET_KEY, non_string_columns.alias("columns")),
        DATASET_KEY,
    )

    value = F.col("cell_value")
    bad_value = F.col("bad_value")
    validation_results = (
        with_cells(schemas.attach(deduplicate_records(records), count_in=records))
        .select("*", F.inline("columns"))
        .withColumn("cell_value", F.col("cells")[F.col("field_name")])
        .groupBy(
            *DATASET_KEY,
            "ordinal",
            F.when(is_invalid(value, F.col("spark_type")), value).alias("bad_value")
        )
        .agg(F.count(value).alias("cells"), F.min("row_id").alias("first_row"))
        .groupBy(*DATASET_KEY, "ordinal")
        .agg(
            F.sum("cells").alias("cells"),
            F.sum(F.when(bad_value.isNotNull(), F.col("cells"))).alias("bad_values"),
            F.min_by(
                bad_value, F.when(bad_value.isNotNull(), F.col("first_row"))
            ).alias("first_bad"),
            F.bool_and(
                bad_value.isNull() | convert(bad_value, "double").isNotNull()
            ).alias("fits_double"),
        )
    )
    suggested_type = F.when(
        F.col("bad_values") > 0, wider_type(F.col("spark_type"), F.col("fits_double"))
    )
    return (
        schemas.rows.select(*DATASET_KEY, F.inline("columns"))
        .join(validation_results, [*DATASET_KEY, "ordinal"], "left")
        .fillna(0, ["cells", "bad_values"])
        .withColumn("suggested_type", suggested_type)
        .drop("fits_double")
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with trimmed ``text``, or null if missing. The first matching rule applies."""

    def bitmask(*type_names: str) -> int:
        return sum(_TYPE_BITS[type_name] for type_name in type_names)

    def can_convert(type_name: str) -> Column:
        return convert(text, type_name).isNotNull()

    return (
        F.when(is_missing(text), None)
        .when(text.isin("0", "1"), bitmask("bigint", "double", "boolean"))
        .when(text.startswith("0") & text.rlike(r"\A[0-9]++\z"), bitmask())
        .when(
            can_convert("double"),
            F.when(can_convert("bigint"), bitmask("bigint", "double")).otherwise(
                bitmask("double")
            ),
        )
        .when(can_convert("timestamp_ntz"), bitmask("timestamp_ntz"))
        .when(can_convert("boolean"), bitmask("boolean"))
        .otherwise(bitmask())
    )
