"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def align(left: Sequence[str], right: Sequence[str]) -> list[Pair]:
    """Return index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors. The longest subsequence of anchors in the same order
    is kept, and the process repeats within each gap, where more words are unique. A gap without anchors is matched
    on its common prefix and suffix.
    """
    aligned = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        left_unique, right_unique = _unique_word_positions(
            left, left_range
        ), _unique_word_positions(right, right_range)
        anchors = [
            (position, right_unique[word])
            for word, position in left_unique.items()
            if word in right_unique
        ]
        if pairs := longest_increasing_subsequence(anchors) or _match_prefix_and_suffix(
            left, right, left_range, right_range
        ):
            aligned += pairs
            boundaries = [
                (left_range.start - 1, right_range.start - 1),
                *pairs,
                (left_range.stop, right_range.stop),
            ]
            for (i, j), (next_i, next_j) in pairwise(boundaries):
                if i + 1 < next_i and j + 1 < next_j:
                    gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Find a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[Pair] = []
    predecessors: dict[Pair, Pair | None] = {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1], key=lambda top: top[1])
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and (previous := predecessors[subsequence[-1]]):
        subsequence.append(previous)
    return subsequence[::-1]


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {
        words[position]: position
        for position in positions
        if counts[words[position]] == 1
    }


def _match_prefix_and_suffix(
    left: Sequence[str], right: Sequence[str], left_range: range, right_range: range
) -> list[Pair]:
    def is_match(pair: Pair) -> bool:
        return left[pair[0]] == right[pair[1]]

    prefix = list(takewhile(is_match, zip(left_range, right_range)))
    suffix = list(
        takewhile(
            is_match,
            zip(
                reversed(left_range[len(prefix) :]),
                reversed(right_range[len(prefix) :]),
            ),
        )
    )
    return prefix + suffix[::-1]
