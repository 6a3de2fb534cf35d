"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rest",
        "lines",
        "numbers",
        "cuts",
        "start",
        "stop",
        "size",
        "token",
        "count",
        "key",
        "node",
        "kept",
    ),
    *(
        "fingerprint",
        "tokens",
        "block",
        "epoch",
        "grade",
        "score",
        "length",
        "n_words",
        "_words",
        "blocks",
        "host",
    ),
    *("license", "matches", "chars", "Removed_Lines", "removed_chars", "a.b"),
)

_SYLLABLES = "ka lo mi ren tu sha vi dor pel an ist um ge no".split()
_FUNCTION_WORDS = "the of and to a in is that".split()


def random_word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))


def random_sentence(rng: random.Random, num_words: int = 12) -> str:
    words = (
        rng.choice(_FUNCTION_WORDS) if i % 4 == 1 else random_word(rng)
        for i in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def generate_prose(seed: int, num_sentences: int = 6) -> str:
    """Generate prose-like text with two sentences per line."""
    rng = random.Random(seed)
    return "".join(
        random_sentence(rng) + " \n"[i % 2] for i in range(num_sentences)
    ).strip()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts))).repartition(3, "doc_id")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )
