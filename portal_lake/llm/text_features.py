"""Feature hashing for text, based on terms, stems and word shapes."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from portal_lake.llm.words import Words, hashes, mix_bits

_STEM_LENGTHS = (4, 6)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: the entries of row ``i`` are stored at ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        is_nonempty = np.diff(self.bounds) > 0
        products = np.zeros(len(is_nonempty))
        products[is_nonempty] = np.add.reduceat(
            weights[self.columns] * self.values, self.bounds[:-1][is_nonempty]
        )
        return products

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns where ``column_mask`` is true and reindex them from zero."""
        entries = np.flatnonzero(column_mask[self.columns])
        new_indices = np.cumsum(column_mask, dtype=np.int32) - 1
        return SparseRows(
            np.searchsorted(entries, self.bounds),
            new_indices[self.columns[entries]],
            self.values[entries],
        )

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(row_weights, np.diff(self.bounds)) * self.values,
            num_columns,
        )


def hash_text_features(texts: pa.Array, bits: int) -> SparseRows:
    """Return a sparse row of ``2 ** bits`` hashed features per text.

    Each word contributes its term (lowercased, with surrounding punctuation stripped), the term's prefix stems (so
    rare forms of a word share learned weights), and its shape (trailing punctuation, whether it is uppercase, and
    whether it repeats the previous word). Each value encodes both the feature's presence and its relative frequency.
    """
    words = Words.of(texts)
    terms = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    forms = [
        terms,
        *(pc.utf8_slice_codeunits(terms, 0, length) for length in _STEM_LENGTHS),
    ]
    feature_hashes = [
        _hash_word_shapes(words),
        *(hashes(form)[words.codes] for form in forms),
    ]
    flat_indices = np.concatenate(
        [
            words.rows << bits | (hashed >> (64 - bits)).view(np.int64)
            for hashed in feature_hashes
        ]
    )
    unique_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = unique_indices >> bits
    values = counts / (counts + 1) + 2 * np.sqrt(counts / np.bincount(words.rows)[rows])
    bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
    return SparseRows(
        bounds,
        (unique_indices - (rows << bits)).astype(np.int32),
        values.astype(np.float32),
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    last_chars = pc.utf8_slice_codeunits(words.vocabulary, -1)
    punctuation_codes = (
        pc.index_in(last_chars, pa.array(list(string.punctuation)))
        .fill_null(-1)
        .to_numpy()
    )
    shape_codes = 2 * (punctuation_codes + 2) + pc.utf8_is_upper(
        words.vocabulary
    ).to_numpy(zero_copy_only=False)
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.rows, prepend=-1) == 0
    )
    return mix_bits((2 * shape_codes[words.codes] + repeats_previous).astype(np.uint64))
