"""Tests for text metrics, the label model and the resulting quality verdicts. Low-quality samples are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from portal_lake.llm.label_model import LabelModel
from portal_lake.llm.quality_rules import evaluate_quality
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    has_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        has_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", "\r\n", "é😀# ", "\xa0", "<&>\v"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 10)], k=rng.randint(0, 90)))
        for _ in range(300)
    ]
    texts += ["x " * word_count for word_count in (7, 8, 9, 50_000)]
    texts += [
        "ab c " * 4 + "a bc " * 4,
        generate_prose(1, 8_000) + "\n" + generate_prose(1, 50),
    ]
    verdicts_df = evaluate_quality(make_documents_df(spark, texts)).verdicts
    assert collect_sorted_rows(verdicts_df, *BASE_COLUMNS) == [
        (doc_id, *brute_force_quality_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.97, 0.9, 0.7, 0.6, 0.55])
    specificity = np.array([0.9, 0.8, 0.7, 0.55, 0.6])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(is_good, sensitivity, specificity)
    vote_matrix = np.where(is_good == is_correct, 1, -1) * (
        rng.random((20_000, 5)) < 0.8
    )
    rows = list(zip(is_good.ravel().tolist(), vote_matrix.tolist(), strict=True))
    votes_df = make_df(spark, "is_good boolean, votes array<int>", rows)
    vote_columns = [F.col("votes")[voter] for voter in range(5)]
    model = LabelModel.fit(votes_df, vote_columns)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert [accuracy.on_good for accuracy in model.accuracies] == pytest.approx(
        sensitivity, abs=0.04
    )
    assert [accuracy.on_bad for accuracy in model.accuracies] == pytest.approx(
        specificity, abs=0.04
    )
    error_count = votes_df.where(
        (model.probability(vote_columns) >= 0.5) != F.col("is_good")
    ).count()
    assert error_count < 0.7 * ((vote_matrix.sum(axis=1) >= 0) != is_good.ravel()).sum()


def test_rejects_low_quality_texts_and_keeps_clean_texts_failing_one_rule(spark):
    def uppercase_with_exclamations(text: str) -> str:
        return "!! ".join(text.upper().split())

    clean_texts = [generate_prose(n) for n in range(200)]
    repeated_line_texts = [
        generate_prose(n, 8).replace("\n", "\nOh.\nOh.\n") for n in range(200, 240)
    ]
    corruptions = [
        uppercase_with_exclamations,
        lambda text: text.replace(" ", "### "),
        lambda text: " | ".join(re.findall(r"\S{5,}", text)),
    ]
    low_quality_texts = [
        corrupt(generate_prose(300 + n)) for n in range(15) for corrupt in corruptions
    ]
    result = evaluate_quality(
        make_documents_df(spark, clean_texts + repeated_line_texts + low_quality_texts)
    )
    verdicts = collect_sorted_rows(result.verdicts, "doc_id", "kept", "broken_rules")
    assert [is_kept for _, is_kept, _ in verdicts] == [True] * 240 + [False] * 45
    assert verdicts[200][2] == ["repeated_lines"]


def test_keeps_all_documents_in_clean_corpus(spark):
    verdicts_df = evaluate_quality(
        make_documents_df(spark, [generate_prose(n, 2 + n % 30) for n in range(300)])
    ).verdicts
    assert verdicts_df.where(~F.col("kept")).isEmpty()


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (None, generate_prose(1)),
        (1, None),
        (2, ""),
        (3, generate_prose(1)),
        (3, generate_prose(1)),
    ]
    verdicts_df = evaluate_quality(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    ).verdicts
    assert collect_sorted_rows(verdicts_df, "doc_id", "n_words", "kept") == [
        (n, 72 if text else 0, bool(text)) for n, text in rows
    ]


def test_handles_empty_input(spark):
    assert evaluate_quality(make_documents_df(spark, [])).verdicts.isEmpty()
