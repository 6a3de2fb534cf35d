"""Validate the operators on the sample tables against SQL, labels and reference implementations."""

import html
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portal_lake.llm import plans
from portal_lake.llm.inputs import default_tokenizer_file, read_corpus_table
from portal_lake.llm.quality_classifier import fit_grade_model
from tests.helpers import collect_sorted_rows
from tests.llm.test_quality_rules import BASE_COLUMNS, brute_force_quality_metrics
from tests.llm.test_simhash import expected_components, expected_fingerprint


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> dict[int, str]:
    return dict(
        collect_sorted_rows(
            read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )


def keep_rates_by_label(df, label_col: str) -> list[float]:
    return [
        keep_rate
        for _, keep_rate in collect_sorted_rows(
            df.groupBy(label_col).agg(F.avg(F.col("kept").cast("int")))
        )
    ]


def test_read_handles_narrower_types_untyped_nulls_and_extra_or_missing_columns(
    spark, tmp_path
):
    source_table = pa.table(
        {"kept": [True], "text": pa.nulls(1), "doc_id": pa.array([7], pa.int32())}
    )
    pq.write_table(source_table, tmp_path / "documents.parquet")
    assert collect_sorted_rows(
        read_corpus_table(spark, str(tmp_path), "documents")
    ) == [(7, None, None, None, None)]


def test_page_main_text_extracts_article_blocks(spark, data_root):
    def extract_article(markup: str) -> str:
        parts = re.split(
            "<(?:p|h1)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    data_dir = str(data_root / "sf0.01")
    pages = collect_sorted_rows(read_corpus_table(spark, data_dir, "pages"))
    actual_df = plans.page_main_text(spark, data_dir).drop("template_blocks")
    assert collect_sorted_rows(actual_df) == [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]


def test_near_duplicate_groups_match_reference(spark, data_dir, texts):
    doc_ids = list(texts)
    fingerprints = list(map(expected_fingerprint, texts.values()))
    expected = [
        (doc_ids[i], f"{fingerprints[i]:016x}", doc_ids[min_index])
        for i, min_index in expected_components(fingerprints, 2)
    ]
    assert (
        collect_sorted_rows(plans.near_copy_groups(spark, data_dir).drop("kept"))
        == expected
    )


def test_exact_duplicate_groups_match_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(plans.EXACT_COPY_GROUPS_SQL).to_arrow_table()
    assert collect_sorted_rows(
        plans.exact_copy_groups(spark, data_dir)
    ) == collect_sorted_rows(expected)


def test_base_quality_metrics_match_brute_force(spark, data_dir, texts):
    expected = [
        (doc_id, *brute_force_quality_metrics(text)) for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(plans.quality_verdicts(spark, data_dir), *BASE_COLUMNS)
        == expected
    )


def test_packed_sequence_checksums_match_tokenizer_output(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        _,
        offset,
        _,
    ) in collect_sorted_rows(plans.packed_sequences(spark, data_dir)):
        assert (checksum, doc_tokens, offset) == (
            zlib.crc32(token_ids[doc_id][start : start + length]),
            len(token_ids[doc_id]),
            0,
        )


def test_detects_all_license_notices_without_false_positives(spark, data_dir, texts):
    expected = [
        (doc_id,)
        for doc_id, text in texts.items()
        if re.search("(?i)(licensed|released) under|rights reserved", text)
    ]
    assert (
        collect_sorted_rows(
            plans.document_licenses(spark, data_dir).where("license IS NOT NULL"),
            "doc_id",
        )
        == expected
    )


@pytest.mark.parametrize(
    "plan", [plans.without_similar_lines, plans.without_repeated_passages]
)
def test_removes_content_from_later_duplicates_of_long_documents(
    spark, data_dir, texts, plan
):
    first_id_by_text = {text: doc_id for doc_id, text in reversed(texts.items())}
    duplicate_ids = [
        doc_id
        for doc_id, text in texts.items()
        if first_id_by_text[text] < doc_id and len(text.split()) > 100
    ]
    cleaned_texts = dict(collect_sorted_rows(plan(spark, data_dir), "doc_id", "text"))
    assert cleaned_texts.keys() == texts.keys() and duplicate_ids
    assert all(len(cleaned_texts[doc_id].split()) < 24 for doc_id in duplicate_ids)


def test_source_mixture_token_count_matches_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    [(sampled_tokens,)] = collect_sorted_rows(
        plans.source_mixture(spark, data_dir).agg(F.sum("tokens"))
    )
    corpus = collect_sorted_rows(
        read_corpus_table(spark, data_dir, "documents"), "text"
    )
    assert sampled_tokens == pytest.approx(
        sum(len(text.split()) for [text] in corpus), rel=0.03
    )


def test_quality_rules_agree_with_unseen_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labeled_df = plans.quality_verdicts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    junk_keep_rate, good_keep_rate = keep_rates_by_label(
        labeled_df.where("NOT base_failed"), "quality"
    )
    assert junk_keep_rate < 0.05 and good_keep_rate > 0.98


def test_classifier_generalizes_to_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings_df = plans.graded_ratings(read_corpus_table(spark, data_dir, "labels"))
    model = fit_grade_model(docs, ratings_df.where("doc_id % 4 > 0"))
    scored_df = model.score(docs, plans.CLEAN, plans.MIN_CLEAN_PROBABILITY)
    held_out_df = scored_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id")
    junk_keep_rate, toxic_keep_rate, clean_keep_rate = keep_rates_by_label(
        held_out_df, "grade"
    )
    assert junk_keep_rate < 0.05 and toxic_keep_rate < 0.12 and clean_keep_rate > 0.98
    assert (
        plans.quality_grades(spark, str(data_root / "sf0.001"))
        .where("expected_grade IS NULL")
        .isEmpty()
    )
