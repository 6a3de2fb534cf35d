"""Tests for selecting rows by ID or by position in a mixture without shuffling the text column."""

import pytest

from portal_lake.llm.mixing import MixingGoal, sample_documents, mix_sources
from portal_lake.llm.selection import deduplicate_by_id, exclude_ids
from portal_lake.workspace import materialize
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import DOCS_WITH_SOURCE_SCHEMA


def test_keeps_max_text_per_id_and_excludes_listed_ids(spark, as_if_large):
    rows = [
        (None, "a", "s"),
        (1, None, None),
        (2, "a", "s"),
        *[(2, "b", "t")] * 2,
        (2, None, "s"),
        (3, "", "s"),
    ]
    selected_df = exclude_ids(
        deduplicate_by_id(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows)),
        make_df(spark, "doc_id bigint", [(3,), (None,)]),
    )
    assert collect_sorted_rows(selected_df) == [(1, None, None), (2, "b", "t")]


@pytest.mark.parametrize(
    "goal", [MixingGoal(budget=0.5, max_epochs=1), MixingGoal(budget=1, max_epochs=3)]
)
def test_sampled_documents_match_mixture_without_shuffle(spark, capsys, goal):
    sources = ["large"] * 8 + ["small", None]
    rows = [(n, "word " * (n % 7), sources[n % 10]) for n in range(900)] + [
        (None, "word", "small"),
        (900, None, None),
    ]
    docs_df = materialize(make_df(spark, DOCS_WITH_SOURCE_SCHEMA, rows))
    sampled_ids = {
        doc_id
        for [doc_id] in collect_sorted_rows(mix_sources(docs_df, goal).draws, "doc_id")
    }
    selected_df = sample_documents(docs_df, goal)
    selected_df.explain()
    assert (
        collect_sorted_rows(selected_df)
        == [row for row in rows if row[0] in sampled_ids]
        and 0 < len(sampled_ids) < 700
    )
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
