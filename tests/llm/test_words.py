"""Tests that ``Words.of`` and ``hash_words`` tokenize consistently with each other and the ``WORD`` regex."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from portal_lake.llm.columns import WORD
from portal_lake.llm.words import Words, hash_words, hashes

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\v",
    "\x1c",
    "\xa0",
    "\x00",
    "a",
    "é",
    "1234567",
    "12345678",
]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_tokens_match_regex_and_hash_consistently(texts):
    sliced_array = pa.array(["skipped", *texts])[1:]
    expected = [
        (row_index, word)
        for row_index, text in enumerate(texts)
        for word in re.findall(WORD, text)
    ]
    words = Words.of(sliced_array)
    assert (
        list(
            zip(words.rows, words.vocabulary.take(words.codes).to_pylist(), strict=True)
        )
        == expected
    )
    assert (
        hash_words(sliced_array).tolist()
        == hashes(words.vocabulary)[words.codes].tolist()
    )
    assert len(set(hashes(words.vocabulary))) == len(words.vocabulary)
