"""Group sliding word windows into segments by seed to reduce the number of rows needed to represent them.

A window's seed is its minimizer: the minimum hash of the word n-grams it contains (Roberts et al., 2004). Identical
windows have the same seed wherever they occur. Adjacent windows usually share the same seed position, in which case
they form a segment.
"""

from collections.abc import Callable

import numpy as np

from portal_lake.llm.batches import concat_ranges, run_bounds
from portal_lake.llm.sentences import PlacedWords
from portal_lake.llm.words import mix_bits

# Shorter seeds repeat by chance, while longer ones produce more segments. Affects performance only, not results.
_SEED_WORDS = 16


def split_seeded_segments(
    words: PlacedWords, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's seed and its start and stop word indices. Every window belongs to exactly one segment."""
    text_bounds = np.searchsorted(words.places, words.text_bounds)
    window_starts = concat_ranges(
        text_bounds[:-1], np.maximum(np.diff(text_bounds) - window_size + 1, 0)
    )
    ngram_size = min(_SEED_WORDS, window_size)
    ngram_hashes = _sliding_reduce(
        words.hashes, ngram_size, lambda left, right: mix_bits(mix_bits(left) + right)
    )
    seeds = _sliding_reduce(ngram_hashes, window_size - ngram_size + 1, np.minimum)[
        window_starts
    ]
    # A segment ends at the end of its text or when its seed leaves the window, even if the next seed is equal.
    is_last = (ngram_hashes[window_starts] == seeds) | (
        np.diff(window_starts, append=-1) != 1
    )
    bounds = run_bounds(seeds, np.cumsum(is_last) - is_last)
    return (
        seeds[bounds[:-1]],
        window_starts[bounds[:-1]],
        window_starts[bounds[1:] - 1] + window_size,
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
