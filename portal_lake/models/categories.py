"""Suggest a catalog category for each dataset from its title, description and tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.text import words
from portal_lake.operators.joins import Lookup, with_group_aggregates
from portal_lake.workspace import materialize

_TEXT_FIELDS_SCHEMA = (
    "name string, description string, category string, tags array<string>"
)


def suggest_categories(descriptors: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Predict each dataset's category with multinomial naive Bayes.

    Trains on the labelled datasets, holding out one in ``holdout_modulus`` as the test set.
    """
    label = F.nullif(F.lower(F.trim("parsed.category")), F.lit(""))
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("fetch_id") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    examples = materialize(
        descriptors.withColumn(
            "parsed", F.from_json("raw_json", _TEXT_FIELDS_SCHEMA)
        ).select(
            *DATASET_KEY,
            split.alias("split_name"),
            label.alias("known_category"),
            F.array_distinct(
                words("parsed.name", "parsed.description", "parsed.tags")
            ).alias("words"),
        )
    )
    predictions = _predict(examples.where(F.col("split_name") == "train"), examples)
    return predictions.select(
        *DATASET_KEY, "split_name", "known_category", "predicted_category"
    )


def category_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the test set's size and prediction accuracy."""
    is_correct = F.col("predicted_category").eqNullSafe(F.col("known_category"))
    return suggestions.where(F.col("split_name") == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(is_correct.cast("double")).alias("accuracy"),
    )


def _predict(train_df: DataFrame, examples: DataFrame) -> DataFrame:
    """Fit naive Bayes on ``train_df`` and add ``predicted_category`` to ``examples``.

    The model is a table of counts, so neither the vocabulary nor the number of categories is capped.
    Only categories that share a word with a dataset are scored. If none does, the majority class is used.
    """
    category = F.col("known_category").alias("category")
    counts = (
        train_df.select(category, F.explode("words").alias("word"))
        .groupBy("word", "category")
        .count()
    )
    # Each word's shares sum to 1 across its categories, so summing shares gives a distinct word count.
    with_shares = with_group_aggregates(
        materialize(counts), ["word"], (1 / F.count("*")).alias("share")
    )
    counts = Lookup.of(with_shares, ["word"])
    vocab_size = counts.rows.agg(F.round(F.sum("share"))).scalar()
    sizes = train_df.groupBy(category).agg(
        F.count("*").alias("datasets"), F.sum(F.size("words")).alias("all_words")
    )
    categories = Lookup.of(
        sizes.withColumn("all_words", F.col("all_words") + vocab_size), ["category"]
    )

    candidates = (
        counts.attach(examples.select(*DATASET_KEY, F.explode("words").alias("word")))
        .groupBy(*DATASET_KEY, "category")
        .agg(F.sum(F.log1p("count")).alias("evidence"), F.sum("share").alias("share"))
        .withColumn(
            "known_words",
            F.round(F.sum("share").over(Window.partitionBy(*DATASET_KEY))),
        )
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    neg_log_prob = F.round(
        F.col("known_words") * F.log("all_words")
        - F.col("evidence")
        - F.log("datasets"),
        9,
    )
    top_categories = (
        categories.attach(candidates)
        .groupBy(*DATASET_KEY)
        .agg(F.min_by("category", F.struct(neg_log_prob, "category")).alias("best"))
    )
    majority_class = categories.rows.agg(
        F.min_by("category", F.struct(-F.col("datasets"), "category"))
    ).scalar()
    prediction = F.coalesce("best", majority_class)
    return examples.join(top_categories, list(DATASET_KEY), "left").withColumn(
        "predicted_category", prediction
    )
