"""Tests for individual pipeline stages, including edge cases, and an end-to-end run on the sample tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from portal_lake.llm.inputs import CORPUS_SCHEMAS
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import generate_prose, with_conflicting_columns

STAGES = dict(corpus_pipeline.STAGES)


def make_corpus_df(spark, rows: list[tuple]):
    records = [
        {"doc_id": doc_id, "text": text, "source": source}
        for doc_id, text, source in rows
    ]
    return make_df(spark, CORPUS_SCHEMAS["documents"], records)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, 3, 3, 5]),
        ("simhash_near_dedup", [1, 3, 5]),
        ("source_mixing", [3, 4, 5]),
    ],
)
def test_stage_preserves_columns_for_edge_case_rows(spark, name, expected):
    duplicate_row = (3, generate_prose(3), "a")
    rows = [
        (None, generate_prose(0), "a"),
        (1, None, None),
        (2, "", "a"),
        duplicate_row,
        duplicate_row,
    ]
    rows += [(4, generate_prose(3), None), (5, generate_prose(5, 4_000), "b")]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    result_df = STAGES[name](spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(
        result_df.toArrow(), "doc_id", "row", "kept", "Removed_Lines"
    ) == [(n, *["theirs"] * 3) for n in expected]


def test_packs_null_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [(None, None, None), (1, "a b", "s"), (1, "a b", "s")])
    )
    chunks = collect_sorted_rows(
        STAGES["packing"](spark, docs_df, ""), "doc_id", "start", "length"
    )
    assert chunks == [(None, 0, 1), (1, 0, 2), (1, 0, 2), (1, 2, 1), (1, 2, 1)]


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, name):
    assert STAGES[name](spark, make_corpus_df(spark, []), "").isEmpty()


def test_line_dedup_recomputes_n_chars(spark):
    cleaned_df = STAGES["line_dedup"](
        spark, make_corpus_df(spark, [(1, "a b", "s"), (2, "b a\né", "s")]), ""
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == [
        (1, "a b", 3),
        (2, "é", 1),
    ]


def test_mixing_downsamples_large_source_without_duplicates(spark):
    docs_df = make_corpus_df(
        spark, [(n, "word", "small" if n < 100 else "large") for n in range(1_000)]
    )
    mixed_df = STAGES["source_mixing"](spark, docs_df, "")
    counts_df = mixed_df.groupBy("source").agg(F.count_distinct("doc_id"), F.count("*"))
    assert collect_sorted_rows(counts_df) == [("large", 700, 700), ("small", 100, 100)]


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [([100], [100]), ([100, 100], [100, 100]), ([100, 130], [100, 108])],
)
def test_mixing_downsamples_only_enough_to_balance_sources(spark, sizes, kept):
    sources = [f"s{index}" for index, size in enumerate(sizes) for _ in range(size)]
    mixed_df = STAGES["source_mixing"](
        spark,
        make_corpus_df(spark, [(n, "word", name) for n, name in enumerate(sources)]),
        "",
    )
    assert [
        count for _, count in collect_sorted_rows(mixed_df.groupBy("source").count())
    ] == kept


def test_pipeline_packs_clean_documents_and_filters_low_quality(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = data_root / "sf0.01"
    packed_df = corpus_pipeline.run(spark, str(data_dir), str(tmp_path))
    token_totals_df = packed_df.groupBy("doc_id", "doc_tokens").agg(
        F.sum("length").alias("packed")
    )
    assert token_totals_df.where(F.col("packed") != F.col("doc_tokens")).isEmpty()
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet")).join(
        token_totals_df, "doc_id", "left"
    )
    [(_, low_quality_retention), (_, clean_retention)] = collect_sorted_rows(
        labels_df.groupBy("quality").agg(F.count("packed") / F.count("*"))
    )
    assert low_quality_retention < 0.05 and clean_retention > 0.55

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, None) for name in STAGES])
    assert (
        corpus_pipeline.run(spark, str(data_dir), str(tmp_path)).count()
        == packed_df.count()
    )
