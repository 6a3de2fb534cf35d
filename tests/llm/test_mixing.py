"""Tests that the mixing exponent satisfies the goal and that sampling follows the source weights."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from portal_lake.llm.mixing import MixingGoal, mix_sources
from tests.helpers import LARGE_SCALE_CONF, configured, make_df, collect_sorted_rows
from tests.llm.corpus import DOCS_WITH_SOURCE_SCHEMA, with_conflicting_columns

SOURCES = ["web"] * 1_500 + ["books"] * 300 + ["code"] * 100
MAX_TOKENS = 40


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return make_df(
        spark,
        DOCS_WITH_SOURCE_SCHEMA,
        [
            (n, "w " * rng.randint(1, MAX_TOKENS), name)
            for n, name in enumerate(SOURCES)
        ],
    )


@pytest.mark.parametrize(
    ("goal", "limited_by"),
    [
        (MixingGoal(entropy=0.9, max_epochs=9), "entropy"),
        (MixingGoal(budget=1.5, entropy=1, max_epochs=2.5), "epochs"),
        (MixingGoal(entropy=0.1), "nothing"),
    ],
)
def test_mixture_satisfies_goal(corpus, goal, limited_by):
    mixture = mix_sources(corpus, goal)
    weight_rows = collect_sorted_rows(
        mixture.weights,
        "source",
        "source_docs",
        "source_tokens",
        "weight",
        "budget_tokens",
    )
    sizes, weights = (np.array([row[index] for row in weight_rows]) for index in (2, 3))
    assert weights == pytest.approx(
        sizes**mixture.exponent / (sizes**mixture.exponent).sum()
    )
    actual_and_target = {
        "entropy": (-(weights * np.log(weights)).sum() / math.log(3), goal.entropy),
        "epochs": (
            (goal.budget * sizes.sum() * weights / sizes).max(),
            goal.max_epochs,
        ),
        "nothing": (mixture.exponent, 1),
    }[limited_by]
    assert actual_and_target[0] == pytest.approx(actual_and_target[1], abs=1e-4)

    draws_by_source = defaultdict(list)
    for source, *draw in collect_sorted_rows(
        mixture.draws, "source", "position", "tokens", "epoch", "doc_id"
    ):
        draws_by_source[source].append(draw)
    for source, doc_count, _, weight, budget in weight_rows:
        positions, tokens, epochs, ids = zip(*draws_by_source[source], strict=True)
        assert budget == pytest.approx(weight * goal.budget * sizes.sum(), abs=1)
        assert abs(sum(tokens) - budget) <= MAX_TOKENS / 2
        assert list(positions) == [0, *accumulate(tokens)][:-1]
        assert list(epochs) == [index // doc_count for index in range(len(ids))]
        assert max(Counter(zip(epochs, ids, strict=True)).values()) == 1
        assert (
            list(ids[:50]) != sorted(ids[:50])
            and ids[:50] != ids[doc_count : doc_count + 50]
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus):
    draws = collect_sorted_rows(mix_sources(corpus).draws)
    with configured(spark, LARGE_SCALE_CONF):
        assert collect_sorted_rows(mix_sources(corpus.repartition(5)).draws) == draws
    assert collect_sorted_rows(mix_sources(corpus, seed=7).draws) != draws


def test_read_order_interleaves_sources_by_weight(corpus):
    mixture = mix_sources(corpus, MixingGoal(entropy=1, max_epochs=9))
    token_counts = Counter()
    for row in mixture.texts(corpus).take(300):
        token_counts[row.source] += len(row.text.split())
    assert (
        len(token_counts) == 3
        and max(token_counts.values()) - min(token_counts.values()) <= MAX_TOKENS
    )


def test_handles_null_blank_and_duplicate_rows(spark):
    text = "w " * 100_000
    rows = [
        (1, text, None),
        (2, text, "a"),
        (2, text, "a"),
        (None, text, "a"),
        (3, None, "b"),
        (4, " ", "a"),
    ]
    mixture = mix_sources(
        with_conflicting_columns(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows))
    )
    assert collect_sorted_rows(mixture.draws, "doc_id", "source", "tokens") == [
        (1, None, 100_000),
        (2, "a", 100_000),
    ]


def test_accepts_precomputed_token_counts(spark):
    docs_df = make_df(
        spark, "doc_id bigint, source string, n int", [(1, "a", 10), (2, "b", 30)]
    )
    mixture = mix_sources(
        docs_df, MixingGoal(budget=1.5, entropy=1, max_epochs=3), tokens=F.col("n")
    )
    assert (
        mixture.exponent,
        collect_sorted_rows(mixture.draws, "doc_id", "epoch"),
    ) == (0, [(1, 0), (1, 1), (1, 2), (2, 0)])


def test_handles_empty_input(spark):
    mixture = mix_sources(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, []))
    assert mixture.exponent == 1 and mixture.draws.isEmpty()


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixingGoal(budget=3, max_epochs=2)
