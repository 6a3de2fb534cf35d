"""Tests that the filtered similarity join removes the same lines as an all-pairs comparison."""

import random
import re
from fractions import Fraction

import pytest

from portal_lake.llm.line_dedup import remove_similar_lines
from portal_lake.settings import MATCHES_PER_TILE
from tests.helpers import LARGE_SCALE_CONF, configured, make_df, collect_sorted_rows
from tests.llm.corpus import DOCS_SCHEMA, make_documents_df, with_conflicting_columns


def brute_force_line_dedup(texts: list[str], threshold: float) -> list[tuple]:
    min_jaccard = Fraction(str(threshold))
    seen_word_sets = []
    cleaned = []
    for doc_id, text in enumerate(texts):
        kept_lines = []
        for line in text.split("\n"):
            words = set(re.findall(r"[^ \t-\r]+", line))
            if not words or all(
                len(words & other) < min_jaccard * len(words | other)
                for other in seen_word_sets
            ):
                kept_lines.append(line)
            seen_word_sets.append(words)
        cleaned.append(
            (doc_id, "\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines))
        )
    return cleaned


def make_near_duplicate_lines(seed: int) -> list[str]:
    """Generate documents from base lines of varying length, edited to fall near the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(900)]
    base_lines = [
        rng.sample(vocabulary[: 3 * size], size)
        for size in (1, 2, 4, 5, 9, 10, 10, 20, 45, 80, 130, 430)
    ]

    def generate_line() -> str:
        original = rng.choice([*base_lines, *[base_lines[7]] * 5])
        edit_rate = rng.uniform(0, 0.25)
        words = [word for word in original if rng.random() > edit_rate]
        words += rng.choices(
            vocabulary[: 3 * len(original)],
            k=round(edit_rate * len(original) * rng.random() * 2),
        )
        return rng.choice([" ", "\t", "  "]).join(rng.sample(words, len(words)))

    return [
        "\n".join(generate_line() for _ in range(rng.randint(1, 6))) for _ in range(170)
    ]


@pytest.mark.parametrize(
    ("threshold", "is_large"),
    [(0.8, False), (0.8, True), (0.5, True), (0.9, False), (1, False)],
)
def test_line_dedup_matches_brute_force(spark, threshold, is_large):
    texts = make_near_duplicate_lines(seed=int(10 * threshold) + is_large)
    with configured(
        spark, LARGE_SCALE_CONF | {MATCHES_PER_TILE.key: "100"} if is_large else {}
    ):
        assert collect_sorted_rows(
            remove_similar_lines(make_documents_df(spark, texts), threshold)
        ) == brute_force_line_dedup(texts, threshold)


def test_removes_line_whose_only_match_is_also_removed(spark):
    texts = ["a b c d", "a b c d e\n\na b c\n \r", "a b c d e f\nA b c d"]
    expected = [(0, "a b c d", 0), (1, "\na b c\n \r", 1), (2, "A b c d", 1)]
    assert (
        collect_sorted_rows(remove_similar_lines(make_documents_df(spark, texts)))
        == expected
    )


def test_handles_very_long_lines_and_texts(spark):
    words = [f"w{n}" for n in range(60_000)]
    texts = [
        " ".join(words),
        " ".join(words[12_000:]),
        " ".join(words[:47_999]),
        "\n".join(words + words),
    ]
    removed_counts = collect_sorted_rows(
        remove_similar_lines(make_documents_df(spark, texts)), "doc_id", "removed_lines"
    )
    assert removed_counts == list(enumerate([0, 1, 0, 60_000]))


def test_preserves_extra_columns_for_edge_case_rows(spark):
    rows = [
        (None, "x y\nx y"),
        (1, None),
        (2, ""),
        (3, "x y\ny x"),
        (3, "x y\ny x"),
        (4, "x y"),
    ]
    input_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    cleaned = remove_similar_lines(input_df).toArrow()
    assert cleaned.column_names == input_df.columns
    assert set(collect_sorted_rows(cleaned, "row", "lines", "rest", "a.b")) == {
        ("theirs",) * 4
    }
    assert collect_sorted_rows(cleaned, "doc_id", "text", "Removed_Lines") == [
        (None, "x y\nx y", 0),
        (1, None, 0),
        (2, "", 0),
        (3, "x y", 1),
        (3, "x y", 1),
        (4, "", 1),
    ]


@pytest.mark.parametrize("texts", [[], [None, " \n"]])
def test_input_without_words_is_unchanged(spark, texts):
    assert collect_sorted_rows(
        remove_similar_lines(make_documents_df(spark, texts))
    ) == [(n, text, 0) for n, text in enumerate(texts)]
