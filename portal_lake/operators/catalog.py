"""Build, merge, audit and search the catalog, which maps each table name to its location and metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY, DEFAULT_CATALOG, DEFAULT_SCHEMA
from portal_lake.functions.text import words
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import get_latest_per_key
from portal_lake.workspace import materialize

TABLE_KEY = ("catalog_name", "schema_name", "table_name")
ENTRY_COLUMNS = (
    *TABLE_KEY,
    "title",
    "description",
    "table_path",
    "license_name",
    "pub_date",
)

_LABEL_COLUMNS = ("title", "description", "license_name", "pub_date")
_RECORD_ORDER = ("registered_at", "record_id")

# Standard BM25 parameters: term frequency saturation and document length normalization.
_BM25_K1 = 1.2
_BM25_B = 0.75


def build_entries(summaries: DataFrame) -> DataFrame:
    """Build catalog entries from dataset summaries."""
    return with_default_namespace(summaries).select(*ENTRY_COLUMNS)


def with_default_namespace(datasets: DataFrame) -> DataFrame:
    """Fill ``catalog_name`` and ``schema_name`` with defaults where they are missing or null."""

    def column_or_default(name: str, default: str) -> Column:
        return (
            F.coalesce(name, F.lit(default))
            if name in datasets.columns
            else F.lit(default)
        )

    defaults = {"catalog_name": DEFAULT_CATALOG, "schema_name": DEFAULT_SCHEMA}
    return datasets.withColumns(
        {name: column_or_default(name, default) for name, default in defaults.items()}
    )


def get_latest_entries(records: DataFrame) -> DataFrame:
    """Return the latest registration for each table name."""
    return get_latest_per_key(records, TABLE_KEY, _RECORD_ORDER).select(*ENTRY_COLUMNS)


def merge_entries(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` and return all entries with the ``action`` taken on each.

    A table's location is immutable, so an entry is ``updated`` only if the incoming path matches. If a new
    name has several paths, the one that sorts first is ``inserted``. All other existing entries are ``kept``.
    """
    entry = F.struct(*_LABEL_COLUMNS, "table_path").alias("entry")
    combined = existing.select(
        *TABLE_KEY, entry, F.lit(False).alias("is_new")
    ).unionByName(incoming.select(*TABLE_KEY, entry, F.lit(True).alias("is_new")))
    locations = combined.groupBy(*TABLE_KEY, "entry.table_path").agg(
        F.max_by("entry", "is_new").alias("entry"),
        F.bool_and("is_new").alias("only_new"),
        F.bool_or("is_new").alias("has_new"),
    )
    action = (
        F.when(F.col("only_new"), "inserted")
        .when(F.col("has_new"), "updated")
        .otherwise("kept")
    )
    return (
        locations.groupBy(*TABLE_KEY)
        .agg(
            F.min_by(
                F.struct("entry.*", action.alias("action")),
                F.struct("only_new", "table_path"),
            ).alias("chosen")
        )
        .select(*TABLE_KEY, "chosen.*")
        .select(*ENTRY_COLUMNS, "action")
    )


def detect_drift(records: DataFrame, summaries: DataFrame) -> DataFrame:
    """Classify each entry as ``current``, ``outdated`` or ``orphan`` (no matching dataset)."""
    latest_entry = F.max_by(
        F.struct("record_id", "table_path", *_LABEL_COLUMNS), F.struct(*_RECORD_ORDER)
    )
    entries = (
        records.groupBy(*TABLE_KEY)
        .agg(latest_entry.alias("entry"), (F.count("*") - 1).alias("superseded"))
        .select(*TABLE_KEY, "entry.*", "superseded")
    )
    published = summaries.select(
        "table_name", "table_path", F.struct(*_LABEL_COLUMNS).alias("published")
    )
    is_matched = F.col("published").isNotNull()
    changed = F.array_compact(
        F.array(
            *(
                F.when(
                    is_matched & ~F.col(name).eqNullSafe(F.col("published")[name]), name
                )
                for name in _LABEL_COLUMNS
            )
        )
    )
    status = (
        F.when(~is_matched, "orphan")
        .when(F.size(changed) > 0, "outdated")
        .otherwise("current")
    )
    return entries.join(published, ["table_name", "table_path"], "left").select(
        *TABLE_KEY,
        "record_id",
        "table_path",
        "superseded",
        status.alias("verdict"),
        changed.alias("changed_fields"),
    )


def find_name_collisions(records: DataFrame) -> DataFrame:
    """List all locations of table names registered at multiple paths. Names are case-insensitive, as in SQL."""
    locations = materialize(
        records.groupBy(
            *(F.lower(name).alias(name) for name in TABLE_KEY), "table_path"
        ).agg(
            F.count("*").alias("registrations"),
            F.min("registered_at").alias("first_registered"),
            F.max(F.struct(*_RECORD_ORDER)).alias("last"),
        )
    )
    collisions = (
        locations.groupBy(*TABLE_KEY)
        .agg(F.count("*").alias("paths"), F.max("last").alias("last_of_name"))
        .where(F.col("paths") > 1)
    )
    is_live = F.col("last") == F.col("last_of_name")
    return (
        Lookup.of(collisions, TABLE_KEY)
        .attach(locations)
        .select(
            *TABLE_KEY,
            "table_path",
            "paths",
            "registrations",
            "first_registered",
            is_live.alias("is_live"),
        )
    )


def license_rollup(summaries: DataFrame) -> DataFrame:
    """Count datasets and missing metadata by portal and license, with ``'ALL'`` marking subtotals."""
    base_counts = summaries.groupBy("portal", "license_name").agg(
        F.count("*").alias("dataset_count"),
        F.count_if(F.coalesce(F.trim("description"), F.lit("")) == "").alias(
            "undescribed"
        ),
        F.count_if(F.col("pub_date").isNull()).alias("undated"),
        F.max("pub_date").alias("newest"),
    )
    totals = [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("dataset_count", "undescribed", "undated")
        ),
        F.max("newest").alias("newest_pub_date"),
    ]
    grain = F.lit(["both", "portal", "license"])[F.grouping_id().cast("int")].alias(
        "grain"
    )
    grouping_sets = [["portal", "license_name"], ["portal"], ["license_name"]]
    # Compute the grand total separately, because grouping sets return no rows for empty input.
    return (
        base_counts.groupingSets(grouping_sets, "portal", "license_name")
        .agg(grain, *totals)
        .unionByName(
            base_counts.agg(F.lit("total").alias("grain"), *totals),
            allowMissingColumns=True,
        )
        .fillna("ALL", ["portal", "license_name"])
        .select(
            "grain",
            "portal",
            "license_name",
            "dataset_count",
            "undescribed",
            "undated",
            "newest_pub_date",
        )
    )


def search(summaries: DataFrame, keywords: Sequence[str], top_k: int = 50) -> DataFrame:
    """Return the ``top_k`` datasets matching ``keywords``, ranked by BM25 over title and description."""
    tf_columns = {
        f"hits_{index}": keyword.lower() for index, keyword in enumerate(keywords)
    }
    if not tf_columns:
        raise ValueError("give at least one keyword")
    term_frequencies = (
        (F.size("words") - F.size(F.array_remove("words", keyword))).alias(name)
        for name, keyword in tf_columns.items()
    )
    documents = materialize(
        summaries.withColumn("words", words("title", "description")).select(
            *DATASET_KEY, "title", F.size("words").alias("length"), *term_frequencies
        )
    )
    corpus_stats = documents.agg(
        F.struct(
            F.count("*").alias("texts"),
            F.avg("length").alias("mean_length"),
            *(F.count_if(F.col(name) > 0).alias(name) for name in tf_columns),
        )
    ).scalar()
    rank_order = [F.round("score", 6).desc(), *DATASET_KEY]
    return (
        documents.where(sum(map(F.col, tf_columns)) > 0)
        .withColumn("corpus", corpus_stats)
        .withColumn("score", sum(map(_bm25_term, tf_columns)))
        .orderBy(*rank_order)
        .limit(top_k)
        .select(
            F.row_number().over(Window.orderBy(*rank_order)).alias("place"),
            *DATASET_KEY,
            "title",
            "score",
        )
    )


def _bm25_term(hits_column: str) -> Column:
    tf = F.col(hits_column)
    corpus_stats = F.col("corpus")
    idf = F.log(
        1
        + (corpus_stats["texts"] - corpus_stats[hits_column] + 0.5)
        / (corpus_stats[hits_column] + 0.5)
    )
    length_norm = 1 - _BM25_B + _BM25_B * F.col("length") / corpus_stats["mean_length"]
    return idf * (_BM25_K1 + 1) * tf / (tf + _BM25_K1 * length_norm)
