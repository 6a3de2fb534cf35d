"""Set similarity joins that match datasets by their field names and text columns by their values.

Both joins are exact and use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If a set must share
``k`` of its ``n`` elements with a match, any ``n - k + 1`` of them include a shared one. Candidates are
therefore generated from each set's rarest elements only, so very common elements produce no pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.functions.descriptor import declared_names
from portal_lake.functions.evaluation import evaluate_once
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.records import digest
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup, tiled_join, with_group_aggregates
from portal_lake.operators.pages import explode_page_cells
from portal_lake.workspace import materialize

_DEFAULT_THRESHOLD = Fraction(4, 5)


def find_similar_schemas(
    descriptors: DataFrame,
    threshold: Fraction = _DEFAULT_THRESHOLD,
    min_fields: int = 3,
) -> DataFrame:
    """Find dataset pairs whose lower-cased field names have a Jaccard similarity of at least ``threshold``.

    Identical field name sets are deduplicated before the search, and matches are then expanded to all datasets.
    """
    names = F.sort_array(
        F.array_distinct(
            F.transform(F.array_compact(declared_names(F.col("raw_json"))), _lower)
        )
    )
    schemas = materialize(
        descriptors.select(
            F.struct(*DATASET_KEY).alias("dataset"), evaluate_once(names).alias("names")
        )
        .where(F.size("names") >= min_fields)
        .withColumn("set_id", digest(F.col("names")))
    )
    field_sets = schemas.select("set_id", "names").distinct()
    exact_matches = field_sets.select("set_id", "set_id", F.lit(1.0)).toDF(
        "left_id", "right_id", "similarity"
    )
    matches = _find_similar_sets(field_sets, threshold).unionByName(exact_matches)
    for side in ("left", "right"):
        datasets = schemas.select(
            F.col("set_id").alias(f"{side}_id"), F.col("dataset").alias(side)
        )
        matches = tiled_join(materialize(matches), datasets, [f"{side}_id"])

    left, right = F.col("left"), F.col("right")
    ordered_pair = {"a": F.least(left, right), "b": F.greatest(left, right)}
    return matches.where(
        (F.col("left_id") != F.col("right_id")) | (left < right)
    ).select(
        *(
            dataset[name].alias(f"{name}_{suffix}")
            for suffix, dataset in ordered_pair.items()
            for name in DATASET_KEY
        ),
        "similarity",
    )


def find_joinable_columns(
    datasets: Lookup,
    pages: DataFrame,
    threshold: Fraction = _DEFAULT_THRESHOLD,
    min_values: int = 10,
) -> DataFrame:
    """Find text columns with at least ``threshold`` of their distinct values in another dataset's text column."""
    fields = filter_loadable(datasets).rows.select("dataset_id", F.inline("fields"))
    text_fields = Lookup.of(
        fields.where(F.col("spark_type") == "string"), ["dataset_id", "field_name"]
    )
    cells = text_fields.attach(
        explode_page_cells(pages).where(~F.col("ragged") & (F.col("cell_value") != "")),
        "semi",
    )
    distinct_values = materialize(
        cells.select("dataset_id", "field_name", "cell_value").distinct()
    )

    column_key = ["dataset_id", "field_name"]
    other_key = ["other_dataset_id", "other_field_name"]
    other_aliases = {name: f"other_{name}" for name in (*column_key, "value_count")}
    frequencies = materialize(
        with_group_aggregates(
            distinct_values, ["cell_value"], F.count("*").alias("holders")
        )
    )
    shared = frequencies.where(F.col("holders") > 1)
    other_values = shared.drop("holders").withColumnsRenamed(other_aliases)

    stats = Lookup.of(
        _prefix_frequency_cutoffs(frequencies, column_key, threshold), column_key
    )
    probes = (
        stats.where(F.col("value_count") >= min_values)
        .attach(shared)
        .where(F.col("holders") <= F.col("cutoff"))
    )
    candidates = (
        tiled_join(
            probes.select(*column_key, "value_count", "cell_value"),
            other_values,
            ["cell_value"],
        )
        .where(F.col("dataset_id") != F.col("other_dataset_id"))
        .select(*column_key, *other_key, "value_count")
        .distinct()
    )
    matches = (
        Lookup.of(candidates, column_key)
        .attach(shared.drop("holders"))
        .join(other_values, [*other_key, "cell_value"], "semi")
        .groupBy(*column_key, *other_key, "value_count")
        .agg(F.count("*").alias("shared_values"))
        .where(
            F.col("shared_values") >= _ceil_fraction(F.col("value_count"), threshold)
        )
    )
    containment = (F.col("shared_values") / F.col("value_count")).alias("containment")
    return matches.join(stats.rows.withColumnsRenamed(other_aliases), other_key).select(
        *column_key,
        *other_key,
        "value_count",
        "other_value_count",
        "shared_values",
        containment,
    )


def _find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one ``left_id, right_id, similarity`` row for each pair of distinct sets that meets ``threshold``."""
    elements = sets.select("set_id", F.explode("names").alias("name"))
    sorted_by_frequency = (
        with_group_aggregates(elements, ["name"], F.count("*").alias("holders"))
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "name"))).alias("elements")
        )
    )
    size = F.size("elements")
    prefix = F.slice(
        "elements", 1, (size - _ceil_fraction(size, threshold) + 1).cast("int")
    )
    prefixes = materialize(
        sorted_by_frequency.withColumn("names", F.col("elements.name"))
        .select("set_id", "names", F.posexplode(prefix).alias("place", "element"))
        .where(F.col("element.holders") > 1)
        .select("set_id", "names", "place", "element.name")
    )
    # The smaller set of a pair must share a larger fraction of its elements, so its prefix is shorter.
    min_overlap = _ceil_fraction(F.size("names"), 2 * threshold / (1 + threshold))
    short_prefixes = prefixes.where(F.col("place") <= F.size("names") - min_overlap)
    left = short_prefixes.select(
        F.col("set_id").alias("left_id"), F.col("names").alias("left"), "name"
    )
    right = prefixes.select(
        F.col("set_id").alias("right_id"), F.col("names").alias("right"), "name"
    )

    left_size = F.size("left")
    right_size = F.size("right")
    intersection_size = F.col("common")
    union_size = left_size + right_size - intersection_size
    return (
        tiled_join(left, right, ["name"])
        .where(
            (left_size < right_size)
            | ((left_size == right_size) & (F.col("left_id") < F.col("right_id")))
        )
        .where(left_size >= _ceil_fraction(right_size, threshold))
        .withColumn("common", evaluate_once(F.size(F.array_intersect("left", "right"))))
        .where(intersection_size >= _ceil_fraction(union_size, threshold))
        .select(
            "left_id", "right_id", (intersection_size / union_size).alias("similarity")
        )
        .distinct()
    )


def _prefix_frequency_cutoffs(
    frequencies: DataFrame, column_key: list[str], threshold: Fraction
) -> DataFrame:
    """Return each column's ``value_count`` and ``cutoff``, the highest frequency of any value in its prefix."""
    column_window = Window.partitionBy(*column_key)
    cumulative_count = F.sum("count").over(column_window.orderBy(F.desc("holders")))
    return (
        frequencies.groupBy(*column_key, "holders")
        .count()
        .withColumns(
            {
                "value_count": F.sum("count").over(column_window),
                "as_common": cumulative_count,
            }
        )
        .where(F.col("as_common") >= _ceil_fraction(F.col("value_count"), threshold))
        .groupBy(*column_key, "value_count")
        .agg(F.max("holders").alias("cutoff"))
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Return ``count * fraction`` rounded up to an integer."""
    return F.ceil(count * fraction.numerator / fraction.denominator)


def _lower(name: Column) -> Column:
    return F.lower(name)
