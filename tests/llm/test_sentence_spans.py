"""Tests that duplicate sentence spans are removed and all other text is preserved byte for byte."""

import random
import re
from itertools import accumulate, product

import pyarrow as pa
import pytest

from portal_lake.llm import sentence_spans
from portal_lake.llm.sentence_spans import SpanConfig, remove_repeated_spans
from portal_lake.llm.sentences import PART_WORDS, Sentences
from tests.helpers import configured, make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    random_sentence,
    with_conflicting_columns,
    random_word,
)

SENTENCE_PAIR_SHAPE = SpanConfig(sentences=2, min_words=1, enough_words=99)


def split_sentences(text: str, config: SpanConfig = SpanConfig()) -> list[str]:
    sentences = Sentences.of(pa.array([text]), config.max_sentence_words)
    return [
        text.encode()[start:stop].decode()
        for start, stop in zip(sentences.starts, sentences.stops, strict=True)
    ]


def brute_force_span_dedup(docs: list[list[str]], config: SpanConfig) -> list[str]:
    def is_full_span(candidate: list[str]) -> bool:
        return (
            len(" ".join(candidate).split()) >= config.min_words
            and len(candidate) >= config.sentences
        )

    def is_span(candidate: list[str]) -> bool:
        return len(" ".join(candidate).split()) >= config.enough_words or is_full_span(
            candidate
        )

    seen, cleaned = set(), []
    for sentences in docs:
        removed_indices, words = set(), re.findall(r"\S+\s*", "".join(sentences))
        word_offsets = [0, *accumulate(len(sentence.split()) for sentence in sentences)]
        span_ranges = set()
        for start, predicate in product(range(len(sentences)), (is_span, is_full_span)):
            stops = range(start + 1, len(sentences) + 1)
            span_ranges.add(
                (
                    start,
                    next(
                        (stop for stop in stops if predicate(sentences[start:stop])),
                        start,
                    ),
                )
            )
        for start, stop in sorted(span_ranges):
            span = tuple(tuple(sentence.split()) for sentence in sentences[start:stop])
            removed_indices.update(
                range(word_offsets[start], word_offsets[stop]) if span in seen else ()
            )
            seen.add(span)
        for start in range(len(words) - config.passage_words + 1):
            window = tuple(map(str.strip, words[start : start + config.passage_words]))
            removed_indices.update(
                range(start, start + config.passage_words) if window in seen else ()
            )
            seen.add(window)
        cleaned.append(
            "".join(
                word for index, word in enumerate(words) if index not in removed_indices
            )
        )
    return cleaned


@pytest.mark.parametrize(
    "shape", [SpanConfig(), SpanConfig(max_sentence_words=99), SENTENCE_PAIR_SHAPE]
)
def test_span_dedup_matches_brute_force(spark, as_if_large, shape):
    rng = random.Random(1)
    pool = [
        random_sentence(rng, word_count).replace("a", "ä")
        for word_count in (1, 2, 3, 5, 8, 9, 11, 13, 20, 35)
    ]
    docs = [
        [
            sentence + rng.choice([" ", "\n", " \n\n"])
            for sentence in rng.choices(pool, k=n % 14)
        ]
        for n in range(120)
    ]
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, map("".join, docs)), shape
    )
    expected = brute_force_span_dedup(
        [
            [part for sentence in doc for part in split_sentences(sentence, shape)]
            for doc in docs
        ],
        shape,
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed_chars") == [
        (n, text, len("".join(docs[n])) - len(text)) for n, text in enumerate(expected)
    ]


def test_splits_only_overlong_sentences_without_losing_text():
    normal, overlong = (
        random_sentence(random.Random(word_count), word_count) + " \n"
        for word_count in (30, 500)
    )
    first, *rest = split_sentences(normal + overlong)
    assert (first, "".join(rest)) == (normal, overlong)
    assert max(len(part.split()) for part in rest) <= PART_WORDS


@pytest.mark.parametrize(("length", "stop_rate"), [(50, 0), (90, 0.04)])
def test_detects_long_duplicate_passage_at_any_offset(spark, length, stop_rate):
    rng = random.Random(length)

    def generate_words(count: int) -> list[str]:
        return [
            f"{random_word(rng)}{rng.getrandbits(30)}"
            + "." * (rng.random() < stop_rate)
            for _ in range(count)
        ]

    passages = [generate_words(length) for _ in range(300)] * 2
    docs = [
        generate_words(rng.randrange(40)) + passage + generate_words(rng.randrange(40))
        for passage in passages
    ]
    cleaned = collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, map(" ".join, docs))),
        "doc_id",
        "text",
    )
    removed = [set(docs[n]) - set(text.split()) for n, text in cleaned]
    assert not any(removed[:300])
    assert all(
        len(removed[n]) >= 24 and removed[n] <= set(passages[n])
        for n in range(300, 600)
    )


def test_fully_removes_duplicate_over_fifty_words_without_matching_sentence_span(spark):
    rng = random.Random(2)
    sentence_lengths = [(16, 4, 4, 4, 4, 4, 3, 17), (25, 26), (20, 11, 20), (25, 25)]
    passages = [
        " ".join(
            random_sentence(rng, word_count) for word_count in lengths
        ).removesuffix(".")
        for lengths in sentence_lengths
    ]
    texts = [f"Before{n} {passage} after{n}." for n, passage in enumerate(passages * 2)]
    expected = [*texts[:4], *(f"Before{n} after{n}." for n in (4, 5, 6)), texts[7]]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


@pytest.mark.parametrize(("passage_words", "block"), [(51, 500_000), (51, 1), (7, 40)])
def test_overlapping_and_periodic_excerpts_match_brute_force(
    spark, monkeypatch, passage_words, block
):
    rng = random.Random(3)
    sources = [
        [random_word(rng) for _ in range(period)] * (3_000 // period)
        for period in (1, 3, 20, 300, 3_000, 3_000)
    ]

    def sample_excerpt() -> list[str]:
        return rng.choice(sources)[rng.randrange(3_000) :][: rng.randint(1, 130)]

    texts = [" ".join(sample_excerpt() + sample_excerpt()) for _ in range(100)]
    texts += texts[:10]
    window_only_config = SpanConfig(
        min_words=999, enough_words=999, passage_words=passage_words
    )
    monkeypatch.setattr(sentence_spans, "_SPANS_PER_BLOCK", block)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        cleaned = collect_sorted_rows(
            remove_repeated_spans(make_documents_df(spark, texts), window_only_config),
            "doc_id",
            "text",
        )
    assert cleaned == list(
        enumerate(
            brute_force_span_dedup([[text] for text in texts], window_only_config)
        )
    )


def test_removes_all_three_duplicate_sentences_when_fewer_meet_word_threshold(spark):
    rng = random.Random(4)
    spans = [
        " ".join(random_sentence(rng, word_count) for word_count in lengths)
        for lengths in [(26, 7, 17), (30, 4, 5), (26, 7, 21)]
    ]
    texts = [f"Before{n}. {span} After{n}." for n, span in enumerate(spans * 2)]
    expected = [*texts[:3], *(f"Before{n}. After{n}." for n in (3, 4, 5))]
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(expected))


def test_keeps_shared_passage_only_in_first_document(spark):
    passage = generate_prose(0, 5)
    notice = "Thank you. Come again. Good bye."
    texts = [
        f"{generate_prose(n)} {passage} {generate_prose(100 + n)}\n{notice}"
        for n in (1, 2, 3)
    ]
    cleaned = collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "text"
    )
    assert cleaned == [
        (0, texts[0]),
        *((n, texts[n].replace(f"{passage} ", "")) for n in (1, 2)),
    ]


def test_passage_shared_by_all_documents_is_shuffled_once_per_block(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = sentence_spans.materialize
    monkeypatch.setattr(
        sentence_spans,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    monkeypatch.setattr(sentence_spans, "_SPANS_PER_BLOCK", 100)
    docs_df = spark.range(600, numPartitions=2).selectExpr(
        "599 - id AS doc_id", "'A. B.' AS text"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert collect_sorted_rows(
            remove_repeated_spans(docs_df, SENTENCE_PAIR_SHAPE).where("text != ''"),
            "doc_id",
        ) == [(0,)]
    assert materialized_dfs[0].where("NOT is_later").count() == 6


def test_full_width_punctuation_and_closing_quotes_end_sentences(spark):
    texts = ['一。二！"Three." Four', 'é. 一。二！"Three." v1.2']
    [_, second_row] = collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts), SENTENCE_PAIR_SHAPE)
    )
    assert second_row == (1, "é. v1.2", 13, [{"start": 4, "stop": 25}])


def test_deduplicates_within_very_long_document(spark):
    passage = generate_prose(1, 20_000) + "\n"
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, [passage + passage])), "text"
    ) == [(passage,)]


def test_preserves_extra_columns_for_edge_case_rows(spark):
    rows = [
        (None, "A. B."),
        (1, None),
        (2, ""),
        *[(3, " A. B.")] * 2,
        *[(4, "A. B. C.")] * 2,
        (5, " \n"),
    ]
    cleaned = remove_repeated_spans(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows)), SENTENCE_PAIR_SHAPE
    ).toArrow()
    assert set(collect_sorted_rows(cleaned, "row", "cuts", "rest", "a.b")) == {
        ("theirs",) * 4
    }
    expected = [(n, "C.", 6) if n == 4 else (n, text, 0) for n, text in rows]
    assert collect_sorted_rows(cleaned, "doc_id", "text", "removed_chars") == expected


def test_span_removal_does_not_affect_other_text_with_same_id(spark):
    rows = [(1, "A. B."), (2, "A. B. C."), (2, "Éééééé.")]
    cleaned_df = remove_repeated_spans(
        make_df(spark, DOCS_SCHEMA, rows), SENTENCE_PAIR_SHAPE
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "A. B."),
        (2, "C."),
        (2, "Éééééé."),
    ]


@pytest.mark.parametrize("texts", [[], [""], [None, "Short."]])
def test_input_without_spans_is_unchanged(spark, texts):
    assert collect_sorted_rows(
        remove_repeated_spans(make_documents_df(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts))
