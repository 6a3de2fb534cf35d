"""Vectorized tokenization and word hashing for use in Python workers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from portal_lake.llm.batches import to_byte_buffer

# Words up to this many bytes are hashed as two integers, avoiding a per-word Python call.
_SHORT_WORD_BYTES = 16
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order, each with its ``vocabulary`` index and source row index."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != encoded.dictionary.index("").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            pc.list_parent_indices(tokens).to_numpy()[is_word],
        )


def hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    offsets, buffer = to_byte_buffer(words)
    return hash_ranges(buffer, offsets[:-1], offsets[1:])


def hash_words(texts: pa.Array) -> np.ndarray:
    """Return the :func:`hashes` of all words in ``texts``. Faster than building a vocabulary first."""
    offsets, buffer = to_byte_buffer(texts)
    delimited = np.insert(buffer, offsets, 0x20)
    boundaries = np.flatnonzero(np.diff(is_space(delimited))) + 1
    return hash_ranges(delimited, boundaries[::2], boundaries[1::2])


def is_space(buffer: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (buffer == 0x20) | ((buffer >= 0x09) & (buffer <= 0x0D))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix unsigned integers with the SplitMix64 finalizer. Distinct inputs never collide."""
    values = (values ^ values >> 30) * _FIRST_FACTOR
    values = (values ^ values >> 27) * _SECOND_FACTOR
    return values ^ values >> 31


def hash_ranges(
    buffer: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the :func:`hashes` of the words in the byte ranges given by ``starts`` and ``stops``."""
    padded = buffer.tobytes() + bytes(8)
    lengths = stops - starts
    uint64_view = np.ndarray(len(buffer) + 1, "<u8", padded, strides=1)
    hashed = mix_bits(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GAMMA
    )
    multiblock_idx = np.flatnonzero(lengths > 8)
    hashed[multiblock_idx] = mix_bits(
        hashed[multiblock_idx] ^ uint64_view[stops[multiblock_idx] - 8]
    )
    long_idx = multiblock_idx[lengths[multiblock_idx] > _SHORT_WORD_BYTES]
    spans = map(slice, starts[long_idx].tolist(), stops[long_idx].tolist())
    hashed[long_idx] = np.fromiter(
        (xxh3_64_intdigest(padded[span]) for span in spans), np.uint64, len(long_idx)
    )
    return hashed
