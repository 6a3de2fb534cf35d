"""Join keys for the line similarity join: each prefix word of a line, or word pairs where a word is too frequent."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.llm.line_sketches import Jaccard
from portal_lake.operators.joins import Lookup
from portal_lake.settings import ROWS_PER_SALT

LINE_KEY = ["doc_id", "line_no"]

_SKETCH_COLUMNS = [*LINE_KEY, "size", "bits", "upper_bits"]
# Two lines with more distinct words than this are joined on single words only, to avoid generating too many pairs.
_MAX_PAIRED_SIZE = 400


class PrefixIndex(NamedTuple):
    """One posting per line and ``token`` with its ``position``, plus the ``salts`` of tokens that remain skewed."""

    postings: DataFrame
    crowded: Lookup


def index_prefixes(sketches: DataFrame, jaccard: Jaccard) -> PrefixIndex:
    """Build an inverted index of line prefixes, replacing skewed words with more selective word pairs.

    In a large corpus, even a line's rarest words occur in many lines. Similar lines that share a prefix word also
    share a later word, at most one position past their prefixes, so a skewed word can be replaced by its pairs with
    those later words. Any remaining skew comes from a large group of similar lines.
    """
    words = sketches.select("*", F.posexplode("prefix").alias("position", "token"))
    words = words.withColumn("token", F.col("token").cast("bigint"))
    word_postings = words.select(*_SKETCH_COLUMNS, "position", "token")
    skewed = _find_skewed_tokens(words)
    if skewed.rows.isEmpty():
        return PrefixIndex(word_postings, skewed)
    pair_postings = skewed.attach(words, "semi").select(
        *_SKETCH_COLUMNS, F.inline(_word_pair_keys(jaccard))
    )
    return PrefixIndex(
        skewed.attach(word_postings, "anti").unionByName(pair_postings),
        _find_skewed_tokens(pair_postings),
    )


def _find_skewed_tokens(postings: DataFrame) -> Lookup:
    salts = F.ceil(F.count("*") / ROWS_PER_SALT.of(postings.sparkSession)).alias(
        "salts"
    )
    return Lookup.of(
        postings.groupBy("token").agg(salts).where(F.col("salts") > 1), ["token"]
    )


def _word_pair_keys(jaccard: Jaccard) -> Column:
    """Return the join keys that replace a skewed word.

    A pair's position is that of its second word minus one, because one word has already matched.
    """
    position = F.col("position")
    token = F.col("token")
    size = F.col("size").cast("bigint")

    def make_pair_key(later_token: Column, offset: Column) -> Column:
        return F.struct(
            (position + offset).alias("position"),
            F.xxhash64(token, later_token).alias("token"),
        )

    pairs = F.transform(
        F.array_append(
            F.slice("prefix", position + 2, F.size("prefix")), F.col("next_word")
        ),
        make_pair_key,
    )
    can_match_short_line = size * jaccard.top <= _MAX_PAIRED_SIZE * jaccard.bottom
    needs_single_word_key = (size * jaccard.top <= jaccard.bottom) | (
        size > _MAX_PAIRED_SIZE
    )
    return F.concat(
        F.when(can_match_short_line, pairs).otherwise(F.array()),
        F.when(needs_single_word_key, F.array(F.struct(position, token))).otherwise(
            F.array()
        ),
    )
