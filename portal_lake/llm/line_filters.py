"""Length, positional and bitmap filters, applied within a task to lines that share a prefix word."""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from portal_lake.llm.batches import Columns, as_bytes, concat_ranges, run_bounds
from portal_lake.llm.line_sketches import SHORT_LINE, Jaccard

# Above this limit, emit only a posting's best candidate and fall back to exhaustive search if it does not match.
_CANDIDATE_LIMIT = 4
# Approximate number of posting pairs filtered per batch.
_PAIR_BATCH_SIZE = 500_000

CANDIDATE_SCHEMA = """
    doc_id bigint, line_no int, size int, other_doc bigint, other_line int, other_size int, words_needed int,
    bucket bigint, has_more boolean"""


@dataclass(frozen=True)
class Postings:
    """Columnar batch of postings, with one entry per (line, prefix word) pair."""

    jaccard: Jaccard
    doc_id: np.ndarray
    line_no: np.ndarray
    size: np.ndarray
    greatest_partner: np.ndarray
    bits: np.ndarray
    upper_bits: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, jaccard: Jaccard) -> "Postings":
        size = batch["size"].to_numpy().astype(np.int64)
        max_partner_size = jaccard.greatest_partner(size, batch["position"].to_numpy())
        bitmaps = (
            batch[name].to_numpy().view(np.uint64) for name in ("bits", "upper_bits")
        )
        return cls(
            jaccard,
            batch["doc_id"].to_numpy(),
            batch["line_no"].to_numpy(),
            size,
            max_partner_size,
            *bitmaps,
        )

    def candidates(self, later: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Return the correctly ordered pairs that pass all filters as three rows: later, earlier, bitmap distance."""
        eligible = (self.size[later] <= self.greatest_partner[earlier]) & (
            self.doc_id[earlier] <= self.doc_id[later]
        )
        later = later[eligible]
        earlier = earlier[eligible]
        later_size = self.size[later]
        earlier_size = self.size[earlier]
        upper_diff = (self.upper_bits[later] ^ self.upper_bits[earlier]) * (
            np.minimum(later_size, earlier_size) > SHORT_LINE
        )
        distance = np.bitwise_count(upper_diff) + np.bitwise_count(
            self.bits[later] ^ self.bits[earlier] ^ upper_diff
        )
        total_size = later_size + earlier_size
        may_match = self.jaccard.is_met((total_size - distance) // 2, total_size)
        later = later[may_match]
        earlier = earlier[may_match]
        distance = distance[may_match]
        in_order = (self.doc_id[earlier] < self.doc_id[later]) | (
            self.line_no[earlier] < self.line_no[later]
        )
        return np.stack([later, earlier, distance])[
            :, in_order & (self.size[earlier] <= self.greatest_partner[later])
        ]


def propose_partners(jaccard: Jaccard, buckets: pa.RecordBatch) -> Columns:
    """Return each posting's earlier candidates or, above the limit, only the closest found with ``has_more`` set."""
    bounds = run_bounds(buckets["bucket"].to_numpy())
    bucket = np.repeat(np.arange(len(bounds) - 1) << 32, np.diff(bounds))
    sort_keys = bucket | buckets["size"].to_numpy()
    order = np.argsort(sort_keys)
    postings = Postings.of(buckets.take(order), jaccard)
    sort_keys = sort_keys[order]
    start = np.searchsorted(sort_keys, bucket | jaccard.least_partner(postings.size))
    stop = np.searchsorted(
        sort_keys, bucket | np.minimum(postings.greatest_partner, 0xFFFFFFFF), "right"
    )
    pairs = _first_candidates(postings, start, stop)
    later, earlier, _ = pairs[:, np.lexsort((pairs[2], pairs[0]))]
    counts = np.diff(run_bounds(later))
    has_more = np.repeat(counts > _CANDIDATE_LIMIT, counts)
    is_selected = ~has_more | (concat_ranges(0, counts) == 0)
    later = later[is_selected]
    earlier = earlier[is_selected]
    return {
        "doc_id": postings.doc_id[later],
        "line_no": postings.line_no[later],
        "size": postings.size[later],
        "other_doc": postings.doc_id[earlier],
        "other_line": postings.line_no[earlier],
        "other_size": postings.size[earlier],
        "words_needed": 1
        + jaccard.extra_words(np.minimum(postings.size[later], postings.size[earlier])),
        "bucket": buckets["bucket"].to_numpy()[later],
        "has_more": has_more[is_selected],
    }


def search_tiles(jaccard: Jaccard, tiles: pa.RecordBatch) -> Columns:
    """Return the probes that are similar to an earlier line in their tile, verifying the closest candidates first."""
    postings = Postings.of(tiles, jaccard)
    texts = as_bytes(tiles["line"])
    is_probe = tiles["is_probe"].to_numpy(zero_copy_only=False)
    get_word_set = cache(lambda row: frozenset(texts[row].split()))

    def has_match(probe: int, build_rows: np.ndarray) -> bool:
        _, earlier, distance = postings.candidates(
            np.full_like(build_rows, probe), build_rows
        )
        probe_words = get_word_set(probe)
        candidates = map(get_word_set, earlier[np.argsort(distance)].tolist())
        return any(
            jaccard.is_met(len(probe_words & other), len(probe_words) + len(other))
            for other in candidates
        )

    matched = []
    for start, stop in pairwise(run_bounds(tiles["tile"].to_numpy())):
        probe_rows, build_rows = (
            start + np.flatnonzero(is_probe[start:stop] == flag)
            for flag in (True, False)
        )
        matched += [
            probe for probe in probe_rows.tolist() if has_match(probe, build_rows)
        ]
        get_word_set.cache_clear()
    return {"doc_id": postings.doc_id[matched], "line_no": postings.line_no[matched]}


def _first_candidates(
    postings: Postings, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Filter each posting against rows ``[start, stop)``, stopping early once it exceeds the candidate limit."""
    pair_batches = [np.empty((3, 0), np.int64)]
    counts = np.zeros(len(start), np.int64)
    active, offset = np.flatnonzero(start < stop), 0
    while len(active):
        stride = max(
            1, min(max(offset, 2 * _CANDIDATE_LIMIT), _PAIR_BATCH_SIZE // len(active))
        )
        lengths = np.minimum(stop[active] - start[active] - offset, stride)
        pair_batches.append(
            postings.candidates(
                np.repeat(active, lengths),
                concat_ranges(start[active] + offset, lengths),
            )
        )
        np.add.at(counts, pair_batches[-1][0], 1)
        offset += stride
        active = active[
            (start[active] + offset < stop[active])
            & (counts[active] <= _CANDIDATE_LIMIT)
        ]
    return np.hstack(pair_batches)
