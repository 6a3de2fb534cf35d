"""Identify the yearly editions of a dataset by title and merge their schemas.

A *series* is two or more datasets from the same portal whose titles match apart from a year suffix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let, evaluate_once
from portal_lake.functions.json_text import json_members
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.records import position
from portal_lake.operators.datasets import describe_datasets
from portal_lake.operators.joins import with_group_aggregates
from portal_lake.workspace import materialize

SERIES_KEY = ("portal", "series_title")

_YEAR_SUFFIX_PATTERN = r" ([0-9]{4})\z"


def find_editions(descriptors: DataFrame) -> DataFrame:
    """Return ``portal, dataset_id, fields, series_title, edition_year`` for each loadable dataset in a series."""
    name_members = F.filter(
        json_members(F.col("raw_json")), lambda member: member["field_key"] == "name"
    )
    candidates = materialize(
        describe_datasets(descriptors.select(*DATASET_KEY, "raw_json"))
        .where(F.col("verdict") == "ok")
        .select(
            *DATASET_KEY, "fields", evaluate_once(F.get(name_members, 0)).alias("name")
        )
        .where(F.col("name.json_kind") == "string")
        .select(
            *DATASET_KEY,
            "fields",
            F.regexp_replace("name.text_value", _YEAR_SUFFIX_PATTERN, "").alias(
                "series_title"
            ),
            F.regexp_extract("name.text_value", _YEAR_SUFFIX_PATTERN, 1).alias(
                "edition_year"
            ),
        )
    )
    return (
        with_group_aggregates(candidates, SERIES_KEY, F.count("*").alias("members"))
        .where("members > 1")
        .drop("members")
    )


def merge_series_columns(editions: DataFrame) -> DataFrame:
    """Merge each series' columns by lowercase name, with a common type and a count of ``editions`` declaring each."""
    types = F.sort_array(F.collect_set("spark_type"))
    is_mixed_numeric = types == F.lit(["bigint", "double"])
    common_type = (
        F.when(F.size(types) == 1, types[0])
        .when(is_mixed_numeric, "double")
        .otherwise("string")
    )
    return (
        editions.select(*SERIES_KEY, F.inline("fields"))
        .groupBy(*SERIES_KEY, F.lower("field_name").alias("field_name"))
        .agg(common_type.alias("spark_type"), F.count("*").alias("editions"))
    )


def with_provenance_columns(columns: Column) -> Column:
    """Append the dataset id and edition year to ``columns``.

    To avoid name collisions, they get more leading underscores than any existing column.
    """
    underscore_counts = F.transform(
        columns["field_name"], lambda name: F.length(F.regexp_extract(name, r"\A_*", 0))
    )
    prefix = F.repeat(F.lit("_"), F.array_max(underscore_counts) + 1)
    provenance = (
        F.struct(
            F.concat(prefix, F.lit(name)).alias("field_name"),
            F.lit(spark_type).alias("spark_type"),
        )
        for name, spark_type in (("dataset_id", "string"), ("edition_year", "bigint"))
    )
    return F.concat(columns, F.array(*provenance))


def edition_fields(columns: Column) -> Column:
    """Map each column of :func:`with_provenance_columns` to an edition's source field, null or a ``constant``."""
    null_string = F.lit(None).cast("string")
    source_names = F.col("fields.field_name")

    def build_field(name: Column, spark_type: Column, constant: Column) -> Column:
        return F.struct(
            name.alias("field_name"),
            spark_type.alias("spark_type"),
            constant.alias("constant"),
        )

    def resolve_columns(lowercase_names: Column) -> Column:
        def resolve_column(column: Column) -> Column:
            return build_field(
                F.get(source_names, position(lowercase_names, column["field_name"])),
                column["spark_type"],
                null_string,
            )

        return F.transform(columns, resolve_column)

    provenance = build_field(
        null_string, F.lit("string"), F.col("dataset_id")
    ), build_field(null_string, F.lit("bigint"), F.col("edition_year"))
    return F.concat(
        let(F.transform(source_names, lambda name: F.lower(name)), resolve_columns),
        F.array(*provenance),
    )
