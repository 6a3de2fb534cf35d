"""Line sketches for the similarity join: each line's rarest words, distinct word count and bitmap."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.llm.batches import (
    Columns,
    map_texts,
    offsets,
    concat_ranges,
    run_bounds,
    text_chunks,
)
from portal_lake.llm.words import Words, hash_words, hashes
from portal_lake.sources.tasks import map_batches

# Words are counted in hash buckets, so the frequency table sent to tasks is 1 MiB regardless of vocabulary size.
_FREQUENCY_BUCKETS = 1 << 20
# Each task counts its words locally, and Spark sums the partial counts in rows of this many buckets.
_BUCKETS_PER_ROW = 32
# Bitmaps are less selective for long lines, so require one extra shared prefix word per this many words of overlap.
_OVERLAP_PER_EXTRA_WORD = 48
_MAX_EXTRA_WORDS = 4

# Up to this many distinct words, a 64-bit bitmap is selective enough, which keeps the postings small.
SHORT_LINE = 72

_SKETCH_SCHEMA = """
    doc_id bigint, line_no int, set_hash bigint, size int, bits bigint, upper_bits bigint, prefix array<int>,
    next_word int"""


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard similarity threshold ``top / bottom``, with filter bounds computed in integer arithmetic."""

    top: int
    bottom: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        if not 0.001 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.001 and 1")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def is_met(self, overlap, total_size):
        """Check whether two sets whose sizes sum to ``total_size`` are similar. Accepts scalars, arrays or columns."""
        return overlap * (self.top + self.bottom) >= total_size * self.top

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a similar set, which is also the minimum required overlap."""
        return -(-size * self.top // self.bottom)

    def extra_words(self, size: np.ndarray) -> np.ndarray:
        """Return how many prefix words, beyond the first, similar sets of at least this size must share."""
        return np.minimum(
            self.least_partner(size) // _OVERLAP_PER_EXTRA_WORD, _MAX_EXTRA_WORDS
        )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        return size - self.least_partner(size) + 1 + self.extra_words(size)

    def greatest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set, given that one of the first shared words is at ``position``."""
        overlap = np.minimum(size, size - position + self.extra_words(size))
        return overlap * (self.top + self.bottom) // self.top - size


def distinct_line_sketches(texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return one sketch per distinct word set, with the ``doc_id`` and ``line_no`` of its first occurrence.

    Sets are considered equal if their size, prefix, bitmap and 64-bit hash of all words match.
    """
    sketches = map_texts(
        texts,
        partial(_sketch_lines, jaccard, _compute_log_frequencies(texts)),
        _SKETCH_SCHEMA,
    )
    sketch_columns = ("size", "bits", "upper_bits", "prefix", "next_word")
    return (
        sketches.groupBy("set_hash", *sketch_columns)
        .agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
        .select("first.*", *sketch_columns)
    )


def _compute_log_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute the log-scaled word frequency of each hash bucket across all texts.

    The search is exact as long as all tasks use the same word order, so hash collisions only affect performance.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_FREQUENCY_BUCKETS, np.int64)
        for chunk in text_chunks(batches):
            np.add.at(frequencies, _bucket_indices(hash_words(chunk["text"])), 1)
        rows = frequencies.reshape(-1, _BUCKETS_PER_ROW)
        row_indices = np.flatnonzero(rows.any(axis=1))
        counts = pa.ListArray.from_arrays(
            np.arange(len(row_indices) + 1) * _BUCKETS_PER_ROW,
            rows[row_indices].ravel(),
        )
        yield pa.record_batch({"row": row_indices, "counts": counts})

    totals = F.array(
        *(F.sum(F.col("counts")[bucket]) for bucket in range(_BUCKETS_PER_ROW))
    ).alias("totals")
    partial_counts = map_batches(
        texts.select("text"), count_words, "row bigint, counts array<bigint>"
    )
    summed = partial_counts.groupBy("row").agg(totals).toArrow()
    frequencies = np.zeros((_FREQUENCY_BUCKETS // _BUCKETS_PER_ROW, _BUCKETS_PER_ROW))
    frequencies[summed["row"].to_numpy()] = (
        pc.list_flatten(summed["totals"]).to_numpy().reshape(-1, _BUCKETS_PER_ROW)
    )
    return np.ceil(4 * np.log2(1 + frequencies.ravel())).astype(np.uint8)


def _bucket_indices(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes.view(np.int64) & (_FREQUENCY_BUCKETS - 1)


def _sketch_lines(
    jaccard: Jaccard, commonness: np.ndarray, chunk: pa.RecordBatch
) -> Columns:
    lines = pc.split_pattern(chunk["text"], "\n")
    lines_per_doc = lines.value_lengths().to_numpy()
    line_indices, tokens = _tokens_by_rarity(Words.of(lines.flatten()), commonness)
    bounds = run_bounds(line_indices)
    starts, sizes = bounds[:-1], np.diff(bounds)
    prefix_lengths = jaccard.prefix_length(sizes)
    prefixes = (tokens[concat_ranges(starts, prefix_lengths)] >> 32).astype(np.int32)
    # Each word flips one of 128 bits, so the bitmaps' Hamming distance never exceeds the sets' symmetric difference.
    # Store the XOR of the two 64-bit halves; the upper half is stored separately only for long lines.
    bit_masks = np.uint64(1) << (tokens >> 20 & 63)
    upper_half = np.bitwise_xor.reduceat(bit_masks * (tokens >> 26 & 1), starts) * (
        sizes > SHORT_LINE
    )
    return {
        "doc_id": np.repeat(chunk["doc_id"].to_numpy(), lines_per_doc)[
            line_indices[starts]
        ],
        "line_no": concat_ranges(0, lines_per_doc)[line_indices[starts]],
        "set_hash": np.add.reduceat(tokens, starts).view(np.int64),
        "size": sizes,
        "bits": np.bitwise_xor.reduceat(bit_masks, starts).view(np.int64),
        "upper_bits": upper_half.view(np.int64),
        "prefix": pa.ListArray.from_arrays(offsets(prefix_lengths), prefixes),
        "next_word": (
            tokens[starts + np.minimum(prefix_lengths, sizes - 1)] >> 32
        ).astype(np.int32),
    }


def _tokens_by_rarity(
    words: Words, commonness: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the line indices and hashes of each line's distinct words, rarest first."""
    word_hashes = hashes(words.vocabulary)
    by_rarity = np.argsort(
        commonness[_bucket_indices(word_hashes)].astype(np.uint64) << 56
        | word_hashes >> 8
    )
    rank = np.empty_like(by_rarity)
    rank[by_rarity] = np.arange(len(rank))
    packed_keys = np.sort(words.rows << 32 | rank[words.codes])
    packed_keys = packed_keys[run_bounds(packed_keys)[:-1]]
    return packed_keys >> 32, word_hashes[by_rarity][packed_keys & 0xFFFFFFFF]
