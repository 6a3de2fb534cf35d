"""Remove near-duplicate lines using an exact set-similarity join (Xiao et al., 2008).

When each line's words are sorted rarest first, similar lines must share a word in their short prefixes. Lines are
shuffled on those words without their text, and filters prune most pairs before verification. A line needs only
one earlier match, so in a large cluster of similar lines each is checked against its best candidate first. Only
lines that remain unmatched are compared exhaustively, in tiles of bounded size.
"""

from functools import partial
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import evaluate_once
from portal_lake.llm.batches import map_buckets
from portal_lake.llm.columns import (
    restore_input_columns,
    doc_id,
    has_word,
    lines,
    alias_input_columns,
    text_or_empty,
    words,
)
from portal_lake.llm.line_filters import (
    CANDIDATE_SCHEMA,
    propose_partners,
    search_tiles,
)
from portal_lake.llm.line_postings import LINE_KEY, index_prefixes
from portal_lake.llm.line_sketches import Jaccard, distinct_line_sketches
from portal_lake.operators.joins import Lookup, salted_join
from portal_lake.settings import MATCHES_PER_TILE
from portal_lake.workspace import materialize

_OTHER_LINE_KEY = ["other_doc", "other_line"]


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove lines whose word set has a Jaccard similarity of at least ``threshold`` with an earlier line's.

    Earlier means a smaller ``doc_id`` or a preceding line in the same text, even if that line is also removed.
    Lines are split on ``\\n``, words are case-sensitive, and lines without words are kept. Adds ``removed_lines``.

    All rows and other columns are preserved; an existing ``removed_lines`` column is overwritten. Null text stays
    null, and text with every line removed becomes empty. Long text is never truncated. Rows sharing a ``doc_id``
    are treated as one document and keep the same lines. Rows with a null id are unchanged and do not affect other
    rows. Empty input returns no rows.
    """
    jaccard = Jaccard.at_least(threshold)
    texts = docs.select(doc_id(), text_or_empty()).where(F.col("doc_id").isNotNull())
    sketches = materialize(distinct_line_sketches(texts, jaccard))
    unique_lines = sketches.join(
        _find_near_duplicates(sketches, texts, jaccard), LINE_KEY, "anti"
    )
    line_numbers = Lookup.of(
        unique_lines.groupBy("doc_id").agg(F.collect_list("line_no").alias("numbers")),
        ["doc_id"],
    )
    deduplicated = _with_remaining_lines(
        line_numbers.attach(alias_input_columns(docs), "left")
    )
    removed_count = F.greatest(
        F.array_size("lines") - F.array_size("rest"), F.lit(0)
    ).cast("bigint")
    return restore_input_columns(
        deduplicated, docs, text=F.array_join("rest", "\n"), removed_lines=removed_count
    )


def _find_near_duplicates(
    sketches: DataFrame, texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the keys of lines in ``sketches`` that are similar to an earlier line."""
    postings, hot_tokens = index_prefixes(sketches, jaccard)
    bucket = F.col("token").bitwiseXOR(
        F.shiftleft(_line_salt(F.coalesce("salts", F.lit(1))), 32)
    )
    salted = (
        hot_tokens.attach(postings, "left")
        .withColumn("bucket", bucket)
        .drop("token", "salts")
    )
    candidates = materialize(
        map_buckets(
            salted, ["bucket"], partial(propose_partners, jaccard), CANDIDATE_SCHEMA
        )
    )
    matched = materialize(_verify_candidates(candidates, texts, jaccard))

    # These postings have unchecked candidates: the search stopped early or covered only one salt of their token.
    stopped_early = candidates.where("has_more").withColumnRenamed("bucket", "token")
    partly_searched = stopped_early.unionByName(
        hot_tokens.attach(postings), allowMissingColumns=True
    )
    # Avoid an anti join: Spark would push it below the hot-token join and apply it to all lines.
    flagged = partly_searched.join(
        matched.withColumn("is_settled", F.lit(True)), LINE_KEY, "left"
    )
    probes = materialize(
        flagged.where(F.isnull("is_settled"))
        .select(*LINE_KEY, "size", "token")
        .distinct()
    )
    if probes.isEmpty():
        return matched
    return matched.union(_search_exhaustively(probes, postings, texts, jaccard))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the keys of lines similar to one of their candidates. Each text is shuffled once, for the pair join."""
    partner = F.struct(
        *_OTHER_LINE_KEY,
        (F.col("size").cast("bigint") + F.col("other_size")).alias("sizes")
    ).alias("partner")
    pairs = materialize(
        candidates.groupBy(*LINE_KEY, partner)
        .agg(
            (F.bool_or("has_more") | (F.count("*") >= F.max("words_needed"))).alias(
                "is_candidate"
            )
        )
        .where("is_candidate")
        .drop("is_candidate")
    )
    partner_keys = (
        pairs.select("partner.other_doc", "partner.other_line")
        .toDF(*LINE_KEY)
        .distinct()
    )
    line_texts = materialize(
        _with_lines(pairs.unionByName(partner_keys, allowMissingColumns=True), texts)
    )
    partner_lines = (
        line_texts.where(F.isnull("partner"))
        .select(*LINE_KEY, "line")
        .toDF(*_OTHER_LINE_KEY, "other")
    )
    overlap = F.size(
        F.array_intersect(words(F.col("line")), words(F.col("other")))
    ).cast("bigint")
    joined = salted_join(
        line_texts.where(F.isnotnull("partner")).select(*LINE_KEY, "line", "partner.*"),
        partner_lines,
        _OTHER_LINE_KEY,
    )
    return (
        joined.where(jaccard.is_met(overlap, F.col("sizes")))
        .select(*LINE_KEY)
        .distinct()
    )


def _search_exhaustively(
    probes: DataFrame, postings: DataFrame, texts: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Return the keys of lines in ``probes`` that are similar to any earlier line with the same token."""
    probe_bounds = probes.groupBy("token").agg(
        F.max("doc_id").alias("last_doc"),
        F.min("size").cast("bigint").alias("least"),
        F.max("size").cast("bigint").alias("greatest"),
    )
    size = F.col("size").cast("bigint")
    is_in_bounds = (
        (F.col("doc_id") <= F.col("last_doc"))
        & (size * jaccard.bottom >= F.col("least") * jaccard.top)
        & (size * jaccard.top <= F.col("greatest") * jaccard.bottom)
    )
    candidates = materialize(
        Lookup.of(probe_bounds, ["token"])
        .attach(postings)
        .where(is_in_bounds)
        .join(probes.withColumn("probes", F.lit(True)), probes.columns, "left")
        .select(*postings.columns, "probes")
    )
    tile_size = isqrt(MATCHES_PER_TILE.of(texts.sparkSession))
    grid = candidates.groupBy("token").agg(
        F.ceil(F.count("probes") / tile_size).alias("rows"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    )
    candidate_lines = _with_lines(Lookup.of(grid, ["token"]).attach(candidates), texts)
    tiles = candidate_lines.select(*postings.columns, "line", F.inline(_grid_tiles()))
    return map_buckets(
        tiles, ["tile"], partial(search_tiles, jaccard), "doc_id bigint, line_no int"
    )


def _grid_tiles() -> Column:
    """Replicate each probe across one row of its token's tile grid, and each candidate across one column."""

    def make_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            F.xxhash64("token", row, column).alias("tile"),
            F.lit(is_probe).alias("is_probe"),
        )

    n_rows, n_cols = F.col("rows"), F.col("columns")
    build_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1),
        lambda row: make_tile(row, _line_salt(n_cols), False),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_cols - 1),
        lambda col: make_tile(_line_salt(n_rows), col, True),
    )
    return F.when(F.col("probes"), F.concat(build_tiles, probe_tiles)).otherwise(
        build_tiles
    )


def _line_salt(n_salts: Column) -> Column:
    return F.pmod(F.xxhash64(*LINE_KEY), n_salts)


def _with_lines(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the ``line`` text for each row's line key by grouping the rows per document and joining them to ``texts``."""
    by_doc = df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*df.drop("doc_id").columns)).alias("wanted")
    )
    split_docs = (
        Lookup.of(by_doc, ["doc_id"])
        .attach(texts)
        .withColumn("lines", evaluate_once(lines(F.col("text"))))
    )
    rows_with_line = F.transform(
        "wanted", lambda row: row.withField("line", F.get("lines", row.line_no))
    )
    return split_docs.select("doc_id", F.inline(rows_with_line)).where(
        F.isnotnull("line")
    )


def _with_remaining_lines(df: DataFrame) -> DataFrame:
    """Split each text into ``lines`` and add ``rest``: the lines listed in ``numbers`` or exempt from deduplication."""
    exempt_indices = F.transform(
        "lines", lambda line, i: F.when(F.col("doc_id").isNull() | ~has_word(line), i)
    )
    retained_indices = F.sort_array(
        F.array_union(F.coalesce("numbers", F.array()), F.array_compact(exempt_indices))
    )
    split_docs = df.withColumn("lines", evaluate_once(lines(F.col("text"))))
    return split_docs.withColumn(
        "rest",
        evaluate_once(F.transform(retained_indices, lambda i: F.get("lines", i))),
    )
