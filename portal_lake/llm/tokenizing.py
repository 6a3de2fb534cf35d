"""Batch-encode texts into token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from portal_lake.llm.batches import (
    as_bytes,
    as_strings,
    to_byte_buffer,
    offsets,
    from_byte_buffer,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Approximate memory limit for each worker's cache of encoded fragments.
_CACHE_BYTES = 48 * 1024 * 1024
_BYTES_PER_ENTRY = 120
_FRAGMENTS_PER_TEXT = 200
_TEXTS_PER_CALL = 8

# First bytes of characters that are never whitespace: ASCII letters and digits, and most UTF-8 lead bytes.
_STARTS_WORD = np.array(
    [
        bytes([byte]).isalnum() or (byte > 0xC2 and byte not in (0xE1, 0xE2, 0xE3))
        for byte in range(256)
    ]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_SPLIT_PREFIXES = frozenset(
    bytes([0x20, byte]) for byte in np.flatnonzero(_STARTS_WORD)
)


class TextEncoder:
    """A batch encoder that is serialized with the tokenizer definition, so executors do not need the file.

    Byte-level BPE never merges a word with the text before its leading space, or with a trailing period or comma.
    For these tokenizers, texts are split at those boundaries and each distinct fragment is encoded once and cached,
    which produces the same ids much faster.
    """

    def __init__(self, tokenizer_file: str | os.PathLike):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._cuts_at_words = _is_plain_byte_bpe(json.loads(self._definition))
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def broadcast(self, spark: SparkSession) -> Broadcast["TextEncoder"]:
        """Broadcast the encoder so workers reuse it and its cache across tasks.

        The broadcast is about the size of the tokenizer file.
        """
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. No special tokens are added."""
        if not self._cuts_at_words:
            encoded = self._ids(list(as_strings(texts)))
            return np.fromiter(
                chain.from_iterable(encoded), TOKEN_ID_DTYPE
            ), np.fromiter(map(len, encoded), np.int64)
        fragments, text_bounds = _split_fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        ids = pa.array(
            self._look_up(as_bytes(dict_encoded.dictionary)), pa.large_binary()
        ).take(dict_encoded.indices)
        bounds, content = to_byte_buffer(ids)
        return (
            content.view(TOKEN_ID_DTYPE),
            np.diff(bounds[text_bounds]) // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, fragments: np.ndarray) -> np.ndarray:
        ids = np.fromiter(map(self._known.get, fragments), object, len(fragments))
        is_cache_miss = np.equal(ids, None)
        self._learn(fragments[is_cache_miss])
        ids[is_cache_miss] = np.fromiter(
            map(self._known.get, fragments[is_cache_miss]), object
        )
        # Evict in LIFO order, since the most recently added fragments tend to be the rarest.
        while self._known_bytes > _CACHE_BYTES:
            fragment, evicted_ids = self._known.popitem()
            self._known_bytes -= _BYTES_PER_ENTRY + len(fragment) + len(evicted_ids)
        return ids

    def _learn(self, fragments: np.ndarray) -> None:
        """Encode fragments and cache their token ids.

        Fragments are concatenated only at safe split boundaries, and the resulting ids are mapped back to fragments
        using each token's byte length.
        """
        joinable, standalone = [], []
        for fragment in fragments:
            (joinable if fragment[:2] in _SPLIT_PREFIXES else standalone).append(
                fragment
            )
        texts = [*standalone, *map(b"".join, batched(joinable, _FRAGMENTS_PER_TEXT))]
        ids = np.fromiter(
            chain.from_iterable(self._ids([text.decode() for text in texts])),
            TOKEN_ID_DTYPE,
        )
        cache_keys = standalone + joinable
        byte_bounds = offsets(np.fromiter(map(len, cache_keys), np.int64))
        bounds = (
            np.searchsorted(offsets(self._widths[ids]), byte_bounds)
            * TOKEN_ID_DTYPE.itemsize
        )
        content = ids.tobytes()
        cache_values = (
            content[start:stop] for start, stop in pairwise(bounds.tolist())
        )
        self._known.update(zip(cache_keys, cache_values, strict=True))
        self._known_bytes += (
            len(cache_keys) * _BYTES_PER_ENTRY + len(content) + int(byte_bounds[-1])
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        batches = batched(texts, _TEXTS_PER_CALL)
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [encoding.ids for encodings in encoded_batches for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _widths(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return byte_lengths


class _PickleByValue:
    """A wrapper that serializes ``value`` with cloudpickle and unpickles as ``value`` itself.

    A broadcast would otherwise pickle the value's class by reference, and executors cannot import it.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return cloudpickle.loads, (self._pickled,)


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check that the tokenizer covers all bytes, uses the standard regex, and has no tokens that span fragments."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(map(_is_bracketed_name, definition["added_tokens"]))
    )


def _is_bracketed_name(token: dict) -> bool:
    name = token["content"]
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        name.isascii()
        and name.startswith("<")
        and set(name).isdisjoint(" .,")
        and not is_context_sensitive
    )


def _split_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries and return the fragments with each text's fragment offsets."""
    text_bounds, content = to_byte_buffer(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    space_offsets = np.flatnonzero(content[:-1] == 0x20)
    is_boundary[space_offsets] = _STARTS_WORD[content[space_offsets + 1]]
    punctuation_offsets = (
        np.flatnonzero((content[1:] == ord(".")) | (content[1:] == ord(","))) + 1
    )
    is_boundary[punctuation_offsets] = _IS_LETTER[content[punctuation_offsets - 1]]
    is_boundary[text_bounds] = True
    fragment_bounds = np.flatnonzero(is_boundary)
    return from_byte_buffer(content, fragment_bounds), np.searchsorted(
        fragment_bounds, text_bounds
    )
