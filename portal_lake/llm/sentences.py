"""Vectorized word and sentence segmentation for batches of texts in Python workers."""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from portal_lake.llm.batches import to_byte_buffer, concat_ranges
from portal_lake.llm.words import hash_ranges, is_space, mix_bits

# Maximum number of words per part when a long sentence is split.
PART_WORDS = 10

# A sentence ends at a line break, at closing punctuation followed by whitespace, or at a full-width terminator.
# Each alternative starts with a literal so the regex engine can skip all other bytes.
_CLOSING_SUFFIX = r"""["')\]]*+\s"""
_SENTENCE_END = re.compile(
    rf"\n|\.{_CLOSING_SUFFIX}|!{_CLOSING_SUFFIX}|\?{_CLOSING_SUFFIX}|。|！|？".encode()
)


@dataclass(frozen=True)
class PlacedWords:
    """Word hashes and byte offsets for a batch of texts.

    ``places`` holds each word's offset in the concatenated text buffer, followed by the buffer length.
    ``text_bounds`` are byte offsets, and ``sentence_bounds`` are word indices.
    """

    hashes: np.ndarray
    places: np.ndarray
    text_bounds: np.ndarray
    sentence_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "PlacedWords":
        text_bounds, content = to_byte_buffer(texts)
        sentence_ends = _sentence_ends(content, text_bounds)
        starts, stops = _word_ranges(content, sentence_ends)
        hashes = hash_ranges(content, starts, stops)
        return cls(
            hashes,
            np.append(starts, len(content)),
            text_bounds,
            np.searchsorted(starts, sentence_ends),
        )

    def located(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map word ranges to row indices and start/stop byte offsets in each text, including trailing whitespace."""
        rows = np.searchsorted(self.text_bounds, self.places[starts], "right") - 1
        text_starts = self.text_bounds[rows]
        text_ends = self.text_bounds[rows + 1]
        return (
            rows,
            self.places[starts] - text_starts,
            np.minimum(self.places[stops], text_ends) - text_starts,
        )

    def number_at(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the first word starting at or after each byte offset in the texts at ``rows``."""
        return np.searchsorted(self.places, self.text_bounds[rows] + byte_offsets)


@dataclass(frozen=True)
class Sentences:
    """Sentence boundaries for a batch of texts.

    ``words`` holds all word hashes; sentence ``i`` is ``words[word_bounds[i]:word_bounds[i + 1]]``. ``rows`` holds
    each sentence's row index, and ``starts`` and ``stops`` its byte range in that text, including trailing whitespace.
    """

    words: np.ndarray
    word_bounds: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_words: int) -> "Sentences":
        """Split texts into sentences. A sentence longer than ``max_words`` is split further into multiple sentences."""
        words = PlacedWords.of(texts)
        is_boundary = np.zeros(len(words.hashes) + 1, bool)
        is_boundary[words.sentence_bounds] = True
        is_boundary[
            _split_long_sentences(words.hashes, np.flatnonzero(is_boundary), max_words)
        ] = True
        word_bounds = np.flatnonzero(is_boundary)
        return cls(
            words.hashes, word_bounds, *words.located(word_bounds[:-1], word_bounds[1:])
        )


def _sentence_ends(content: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    ends = (
        match.end()
        for bounds in pairwise(text_bounds.tolist())
        for match in _SENTENCE_END.finditer(content, *bounds)
    )
    return np.concatenate([text_bounds, np.fromiter(ends, np.int64)])


def _word_ranges(
    content: np.ndarray, sentence_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and stop byte offsets. A sentence boundary separates words even without whitespace."""
    is_end = np.zeros(len(content) + 1, bool)
    is_end[sentence_ends] = True
    space_mask = np.pad(is_space(content), 1, constant_values=True)
    space_before = space_mask[:-1]
    space_after = space_mask[1:]
    return np.flatnonzero(~space_after & (space_before | is_end)), np.flatnonzero(
        ~space_before & (space_after | is_end)
    )


def _split_long_sentences(
    word_hashes: np.ndarray, word_bounds: np.ndarray, max_words: int
) -> np.ndarray:
    """Return the word indices at which to split long sentences, chosen by winnowing (Schleimer et al., 2003).

    Each window of ``PART_WORDS`` consecutive bigrams is split at the bigram with the minimum hash. A passage
    therefore gets the same splits wherever it occurs, except within ``PART_WORDS`` words of either end.
    """
    lengths = np.diff(word_bounds)
    is_too_long = lengths > max(max_words, PART_WORDS)
    bigram_hashes = mix_bits(mix_bits(word_hashes[:-1]) + word_hashes[1:])
    min_indices = starts = concat_ranges(
        word_bounds[:-1][is_too_long], lengths[is_too_long] - PART_WORDS
    )
    for step in range(1, PART_WORDS):
        min_indices = np.where(
            bigram_hashes[starts + step] < bigram_hashes[min_indices],
            starts + step,
            min_indices,
        )
    return min_indices + 1
