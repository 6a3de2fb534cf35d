"""Test that the hash index identifies exact duplicates regardless of bucket size or key width."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from portal_lake.llm.exact_dedup import exact_duplicates, grow_directory, read_index
from tests.helpers import configured, make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_dedup(texts: list[str | None]) -> list[tuple]:
    ids_by_content = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_content[re.sub(r"[ \t-\r]", "", text or "")].append(doc_id)
    canonical_ids = {
        content: min(ids, key=lambda n: (-len(texts[n] or ""), n))
        for content, ids in ids_by_content.items()
    }
    return sorted(
        (
            n,
            canonical_ids[content],
            len(ids),
            n == canonical_ids[content],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in ids_by_content.items()
        for n in ids
    )


def make_skewed_corpus() -> list[str | None]:
    rng = random.Random(0)
    texts = [
        generate_prose(rng.randrange(150) if n % 3 else 0, 1)
        + rng.choice(["", " ", "\r\n"])
        for n in range(600)
    ]
    return [
        *texts,
        None,
        "",
        "\v\f",
        "\xa0",
        "a b",
        "A b",
        "é😀 ",
        "é😀\t",
        generate_prose(1, 5_000),
        generate_prose(1, 5_000) + "x",
    ]


@pytest.mark.parametrize(
    ("bucket_bytes", "key_bits"), [(10**9, 63), (2_000, 63), (2_000, 2)]
)
def test_groups_match_brute_force_with_bucket_splits_and_hash_collisions(
    spark, as_if_large, bucket_bytes, key_bits
):
    texts = make_skewed_corpus()
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual_df = exact_duplicates(
            make_documents_df(spark, texts),
            bucket_bytes=bucket_bytes * 10,
            key_bits=key_bits,
        )
    assert collect_sorted_rows(actual_df) == brute_force_dedup(texts)


def test_splits_only_buckets_over_capacity():
    directory = grow_directory(
        np.array([1, 1, 1, 1, 4, 4, 25, 3]), capacity=10
    ).to_pydict()
    assert directory["bucket"] == [0, 0, 0, 0, 1, 1, 2, 3]
    assert directory["local_depth"] == [1, 1, 1, 1, 2, 2, 3, 3]
    assert directory["pages"] == [1, 1, 1, 1, 1, 1, 3, 1]
    assert grow_directory(np.array([3, 3, 3, 3]), capacity=6).to_pydict()["bucket"] == [
        0,
        1,
    ]


def test_persisted_index_has_one_file_per_key_range(spark, tmp_path):
    exact_duplicates(
        make_documents_df(spark, [generate_prose(n % 200, 1) for n in range(400)]),
        str(tmp_path),
        bucket_bytes=12_000,
    )
    index = read_index(spark, str(tmp_path))
    key_ranges = collect_sorted_rows(
        index.entries.groupBy(F.input_file_name()).agg(F.min("key"), F.max("key")),
        "min(key)",
        "max(key)",
    )
    assert 1 < len(key_ranges) == index.directory.select("bucket").distinct().count()
    assert all(
        prev_max < next_min for (_, prev_max), (next_min, _) in pairwise(key_ranges)
    )
    assert collect_sorted_rows(index.entries.groupBy("copies").count()) == [(2, 200)]


def test_deduplicates_new_batch_against_persisted_index(spark, tmp_path):
    texts = make_skewed_corpus()
    docs = make_documents_df(spark, texts)
    exact_duplicates(docs.where("doc_id < 300"), str(tmp_path))
    actual_df = exact_duplicates(
        docs.where("doc_id >= 300"), earlier=read_index(spark, str(tmp_path))
    )
    assert collect_sorted_rows(actual_df) == brute_force_dedup(texts)[300:]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [(7, "a b"), (7, "a b"), (None, "ab "), (None, "alone")]
    actual_df = exact_duplicates(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    ).drop("text_sha256")
    assert collect_sorted_rows(actual_df) == [
        (None, None, 1, True),
        (None, 7, 3, False),
        (7, 7, 3, False),
        (7, 7, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents_df(spark, [])).isEmpty()
