"""Tests that packed sequences reassemble into the tokenizer's original token IDs."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portal_lake.llm.inputs import default_tokenizer_file
from portal_lake.llm.packing import pack_documents
from portal_lake.llm.tokenizing import TextEncoder
from tests.helpers import configured, make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

WHITESPACE = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
TEXT_FRAGMENTS = [
    *WHITESPACE,
    "a",
    "Word",
    "'s",
    "'",
    "12",
    ".",
    ",",
    "é",
    "ж",
    "日",
    "😀",
    "\x00",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer(monkeypatch, name):
    monkeypatch.setattr("portal_lake.llm.tokenizing._CACHE_BYTES", 5_000)
    tokenizer_path = default_tokenizer_file().with_name(name)
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    encoder = TextEncoder(tokenizer_path)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=8,
        )
    )
    def assert_encodings_match(texts: list[str]) -> None:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_encodings_match()


def test_splits_documents_losslessly_into_power_of_two_chunks(spark, as_if_large):
    texts = [
        None,
        "",
        "日本 😀",
        generate_prose(0, 3_000),
        *(generate_prose(n, n) for n in range(1, 30)),
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        options = {"max_length": 64, "end_id": 7, "batch_tokens": 128}
        packed = pack_documents(
            make_documents_df(spark, texts), default_tokenizer_file(), **options
        ).toArrow()
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    chunks = defaultdict(list)
    for doc_id, start, length, doc_tokens, ids, *_ in collect_sorted_rows(packed):
        assert (start, 4 * length) == (
            sum(map(len, chunks[doc_id, doc_tokens])),
            len(ids),
        )
        chunks[doc_id, doc_tokens].append(np.frombuffer(ids, "<u4"))
    for doc_index, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        doc_chunks = chunks[doc_index, len(ids)]
        assert np.concatenate(doc_chunks).tolist() == ids
        assert list(map(len, doc_chunks)) == [64] * (len(ids) // 64) + [
            bit for bit in (32, 16, 8, 4, 2, 1) if len(ids) & bit
        ]

    sequence_ids, lengths, batch_ids = zip(
        *collect_sorted_rows(packed, "sequence_id", "length", "batch_id"), strict=True
    )
    assert list(sequence_ids) == list(range(len(packed))) and list(lengths) == sorted(
        lengths, reverse=True
    )
    batches = [
        np.array(lengths)[np.equal(batch_ids, batch_id)]
        for batch_id in range(batch_ids[-1] + 1)
    ]
    for batch, next_batch in zip(batches, [*batches[1:], [0]], strict=True):
        assert len(set(batch)) == 1 and (
            sum(batch) == 128 or (sum(batch) < 128 and next_batch[0] < batch[0])
        )


def test_packs_null_and_duplicate_rows(spark):
    input_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    )
    packed_df = pack_documents(input_df, default_tokenizer_file())
    assert collect_sorted_rows(packed_df, "doc_id", "length", "sequence_id") == [
        (None, 1, 2),
        (1, 2, 0),
        (1, 2, 1),
    ]


def test_handles_empty_input(spark):
    assert pack_documents(
        make_documents_df(spark, []), default_tokenizer_file()
    ).isEmpty()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            make_documents_df(spark, []), default_tokenizer_file(), max_length=1_000
        )
