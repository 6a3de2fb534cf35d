"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) and pigeonring filtering (Qin and Xiao, 2018).

A fingerprint is split into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there
is a starting segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m`` bits. The
chain's prefix provides the bucket keys for candidate generation, and its remaining segments prune the candidates
before the full Hamming distance check.
"""

from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from portal_lake.llm.batches import (
    Columns,
    as_bytes,
    map_buckets,
    map_texts,
    run_bounds,
)
from portal_lake.llm.columns import doc_id, text_or_empty
from portal_lake.operators.graph import to_star_edges, connected_components
from portal_lake.operators.joins import Lookup, salted_join
from portal_lake.workspace import materialize

_ALL_BITS = (1 << 64) - 1
_BUCKET_COLUMNS = ("start", "mask", "key")
# A larger distance needs more segments, leaving too few bits per key to partition the fingerprints effectively.
_MAX_DISTANCE = 6
# A chain of this many segments may differ in at most one bit, so it needs at most two keys.
_KEYED_LINKS = 4


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    seed: int = 42,
    bucket_rows: int = 2_048,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept`` for every row of ``docs``; other columns are ignored.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no false negatives.
    ``component_id`` is the minimum ``doc_id`` in the connected component, and that document is marked ``kept``.
    Fingerprints are deduplicated before the search. Buckets larger than ``bucket_rows`` are split on their remaining
    bits, which does not affect the result.

    Null, empty or blank text has fingerprint 0 and is linked like any other. Long texts are never truncated.
    Duplicate rows each get the same result. A row with a null id creates no edges and is not kept; it gets the
    component of a document with the same fingerprint, or null if there is none. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(
            f"shingle_words must be positive, and max_distance between 0 and {_MAX_DISTANCE}"
        )
    hashed_docs = materialize(fingerprints(docs, shingle_words, seed))
    docs_with_id = hashed_docs.where(F.col("doc_id").isNotNull())
    nodes = materialize(
        docs_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _links(nodes, Ring.over(_ALL_BITS, max_distance), bucket_rows)
    )
    component_ids = nodes.join(components.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    is_canonical = F.coalesce(
        F.col("doc_id") == F.col("component_id"), F.lit(False)
    ).alias("kept")
    return salted_join(hashed_docs, component_ids, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", "component_id", is_canonical
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """Compute the SimHash of each document and return ``doc_id, fingerprint``.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Shingles are
    space-joined words with ASCII letters lowercased. A text shorter than ``shingle_words`` is a single shingle.
    """

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        shingle_hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        bit_counts = (
            np.unpackbits(shingle_hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(shingle_hashes) // 2).view(np.int64).item()

    def hash_chunk(chunk: pa.RecordBatch) -> Columns:
        return {
            "doc_id": chunk["doc_id"],
            "fingerprint": list(map(compute_simhash, as_bytes(chunk["text"]))),
        }

    return map_texts(
        docs.select(doc_id(), text_or_empty()),
        hash_chunk,
        "doc_id bigint, fingerprint bigint",
    )


@dataclass(frozen=True)
class Ring:
    """A subset of fingerprint bits split into ``2 * max_distance + 1`` segments, each stored as a bitmask."""

    segments: tuple[int, ...]
    max_distance: int

    @classmethod
    def over(cls, mask: int, max_distance: int) -> "Ring":
        bits = [1 << position for position in range(64) if mask >> position & 1]
        num_segments = 2 * max_distance + 1
        segment_bits = (
            bits[i * len(bits) // num_segments : (i + 1) * len(bits) // num_segments]
            for i in range(num_segments)
        )
        return cls(tuple(map(sum, segment_bits)), max_distance)

    def chain(self, start: int) -> tuple[int, ...]:
        return self.segments[start:] + self.segments[:start]

    def budget(self, chain_length: int) -> int:
        return chain_length * self.max_distance // len(self.segments)

    def keys(self) -> list[tuple[int, int]]:
        """Return the ``start, mask`` pairs that define the bucket keys.

        Two fingerprints whose chain from ``start`` stays within the distance budget match on one of its masks.
        """
        key_masks = []
        for start in range(len(self.segments)):
            chain = self.chain(start)[:_KEYED_LINKS]
            prefix = [
                segment
                for chain_length, segment in enumerate(chain, 1)
                if self.budget(chain_length) == 0
            ]
            suffix = chain[len(prefix) :]
            matching_subsets = combinations(
                suffix, len(suffix) - self.budget(len(chain))
            )
            key_masks += [
                (start, sum(prefix) + sum(segments)) for segments in matching_subsets
            ]
        return key_masks


def _links(nodes: DataFrame, ring: Ring, bucket_rows: int) -> DataFrame:
    """Return edges connecting all near-duplicate nodes, as a forest per bucket rather than every matching pair."""
    starts, masks = zip(*ring.keys(), strict=True)
    keys = F.inline(F.arrays_zip(F.lit(list(starts)), _to_bigint_array(masks))).alias(
        "start", "mask"
    )
    buckets = _bounded_buckets(
        nodes.select("fingerprint", "node", keys), ring.max_distance, bucket_rows
    )
    return map_buckets(
        buckets,
        _BUCKET_COLUMNS,
        partial(_link_buckets, ring),
        "node bigint, component bigint",
    )


def _bounded_buckets(
    members: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Add the bucket ``key``, recursively splitting oversized buckets with a ring over their unmasked bits.

    Fingerprints are distinct, so a bucket with ``f`` unmasked bits has at most ``2 ** f`` members and the recursion
    terminates.
    """
    keyed = members.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    is_oversized = F.col("count") > max(bucket_rows, 4**max_distance)
    oversized = Lookup.of(
        keyed.groupBy(*_BUCKET_COLUMNS).count().where(is_oversized).drop("count"),
        _BUCKET_COLUMNS,
    )
    masks = [
        row.mask & _ALL_BITS
        for row in oversized.rows.select("mask").distinct().collect()
    ]
    if not masks:
        return keyed
    child_masks = (
        [mask | extra_bits for _, extra_bits in Ring.over(~mask, max_distance).keys()]
        for mask in masks
    )
    child_masks_col = F.map_from_arrays(
        _to_bigint_array(masks), F.array(*map(_to_bigint_array, child_masks))
    )[F.col("mask")]
    sub_buckets = oversized.attach(keyed, "semi").withColumn(
        "mask", F.explode(child_masks_col)
    )
    return oversized.attach(keyed, "anti").unionByName(
        _bounded_buckets(materialize(sub_buckets), max_distance, bucket_rows)
    )


def _link_buckets(ring: Ring, buckets: pa.RecordBatch) -> Columns:
    simhashes = buckets["fingerprint"].to_numpy().view(np.uint64)
    node_ids = buckets["node"].to_numpy()
    start = buckets["start"].to_numpy()
    chain_masks = np.array(
        [list(accumulate(ring.chain(i))) for i in range(len(ring.segments))], np.uint64
    )
    bounds = run_bounds(*(buckets[key].to_numpy() for key in _BUCKET_COLUMNS))
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    rows = np.arange(len(buckets))
    edges = [np.empty((2, 0), np.int64)]
    for offset in range(1, np.diff(bounds).max()):
        candidates = rows = rows[rows + offset < bucket_end[rows]]
        # The longest chain covers the entire ring, so the last iteration is the full Hamming distance check.
        for chain_length, masks in enumerate(chain_masks.T, 1):
            diff_bits = (
                simhashes[candidates] ^ simhashes[candidates + offset]
            ) & masks[start[candidates]]
            candidates = candidates[
                np.bitwise_count(diff_bits) <= ring.budget(chain_length)
            ]
        edges.append(node_ids[[candidates, candidates + offset]])
    forest = to_star_edges(pa.table(list(np.hstack(edges)), ["one", "other"]))
    return {"node": forest["node"], "component": forest["component"]}


def _to_bigint_array(masks: list[int] | tuple[int, ...]) -> Column:
    """Convert unsigned 64-bit masks to a Spark array literal of signed bigints."""
    return F.lit(np.array(masks, np.uint64).view(np.int64))
