"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

Each text is keyed by a hash of its bytes. A directory maps a key's leading bits to a bucket: a key range that
a single task processes and writes as one file. Hash collisions are resolved by chaining and comparing bytes,
so different texts are never merged.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from portal_lake.llm.batches import Columns, as_bytes, map_groups, map_texts
from portal_lake.llm.columns import doc_id, text_or_empty
from portal_lake.operators.joins import Lookup, salted_join
from portal_lake.settings import MIB
from portal_lake.workspace import materialize

_WHITE_SPACE = b" \t\n\v\f\r"
_KEY_BITS = 63
# Caps the directory at about four million slots. Buckets still over capacity at this depth use overflow pages.
_MAX_DEPTH = 22
# Per-entry overhead in bytes, excluding the text.
_ENTRY_BYTES = 80

# One entry per distinct text: its row count, plus the retained row's ``doc_id``, code point count and row number.
_ENTRY_SCHEMA = "key bigint, content binary, sha256 binary, copies bigint, doc_id bigint, chars int, row_no bigint"
_DIRECTORY_SCHEMA = "slot bigint, bucket int, local_depth int, pages int"


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index: ``directory`` has one row per slot, ``entries`` one key-sorted file per bucket."""

    directory: DataFrame
    entries: DataFrame


def exact_duplicates(
    docs: DataFrame,
    index_location: str | None = None,
    earlier: HashIndex | None = None,
    bucket_bytes: int = 32 * MIB,
    key_bits: int = _KEY_BITS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``; other columns are ignored.

    Texts are duplicates if they match after removing ASCII whitespace. Each group retains the row with the most
    code points, breaking ties by lowest ``doc_id``. ``text_sha256`` identifies the text's index entry. The index is
    written to ``index_location``, which must be unused and can be loaded with :func:`read_index`, or to scratch
    tables by default. To deduplicate incrementally against all previous batches, pass an ``earlier`` index built
    with the same ``key_bits``; it is merged into the new one. ``bucket_bytes`` and ``key_bits`` do not affect results.

    Null, empty and blank texts are all equal. Texts are compared in full, regardless of length. Identical rows are each
    counted, and exactly one row per group is ``kept``. Null ids sort last in ties. Empty input returns no rows.
    """
    if bucket_bytes < 1 or not 1 <= key_bits <= _KEY_BITS:
        raise ValueError(
            f"bucket_bytes must be positive, and key_bits between 1 and {_KEY_BITS}"
        )
    texts = docs.select(doc_id(), text_or_empty()).withColumn("chars", F.length("text"))
    schema = (
        f"doc_id bigint, row_no bigint, sha256 binary, entry struct<{_ENTRY_SCHEMA}>"
    )
    hashed_docs = materialize(map_texts(texts, _EntryBuilder(key_bits), schema), "zstd")
    entries = hashed_docs.where(F.col("entry.key").isNotNull()).select("entry.*")
    if earlier is not None:
        entries = entries.union(earlier.entries.withColumn("row_no", F.lit(-1)))
    index = _build_index(entries, bucket_bytes, index_location)
    groups = index.entries.select(
        "sha256", "copies", F.struct("doc_id", "row_no").alias("keeper")
    )
    return salted_join(hashed_docs.drop("entry"), groups, ["sha256"]).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row_no") == F.col("keeper.row_no")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
    )


def read_index(spark: SparkSession, location: str) -> HashIndex:
    return HashIndex(
        spark.read.schema(_DIRECTORY_SCHEMA).parquet(f"{location}/directory"),
        spark.read.schema(_ENTRY_SCHEMA).parquet(f"{location}/entries"),
    )


def grow_directory(prefix_bytes: np.ndarray, capacity: int) -> pa.Table:
    """Grow the directory from one bucket by splitting those over capacity, doubling it when one has a single slot.

    ``prefix_bytes`` holds the total bytes for each fixed-length key prefix. That length is the maximum bucket depth.
    """
    local_depth = np.zeros(1, np.int32)
    while True:
        slots = np.arange(len(local_depth))
        global_depth = len(local_depth).bit_length() - 1
        bucket = (
            np.cumsum(slots % (1 << (global_depth - local_depth)) == 0, dtype=np.int32)
            - 1
        )
        bucket_sizes = np.bincount(
            bucket, prefix_bytes.reshape(len(slots), -1).sum(axis=1)
        )[bucket]
        if len(slots) == len(prefix_bytes) or bucket_sizes.max() <= capacity:
            pages = np.ceil(bucket_sizes / capacity).astype(np.int32)
            return pa.table(
                {
                    "slot": slots,
                    "bucket": bucket,
                    "local_depth": local_depth,
                    "pages": pages,
                }
            )
        local_depth = np.repeat(local_depth + (bucket_sizes > capacity), 2)


class _EntryBuilder:
    """Hashes and numbers a task's rows, emitting one index entry per distinct text in a chunk, padded with nulls."""

    def __init__(self, key_bits: int):
        self._key_bits, self._rows_done = key_bits, 0

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        contents = [
            text.translate(None, _WHITE_SPACE) for text in as_bytes(chunk["text"])
        ]
        hashes = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64)
        entries = pa.record_batch(
            {
                "key": (
                    hashes >> (64 - self._key_bits) << (_KEY_BITS - self._key_bits)
                ).view(np.int64),
                "content": contents,
                "sha256": [hashlib.sha256(content).digest() for content in contents],
                "copies": np.ones(len(chunk), np.int64),
                "doc_id": chunk["doc_id"],
                "chars": chunk["chars"],
                "row_no": (TaskContext.get().partitionId() << 36)
                + self._rows_done
                + np.arange(len(chunk)),
            }
        )
        self._rows_done += len(chunk)
        merged = pa.record_batch(_merge_duplicates(entries)).to_struct_array()
        padded = pa.concat_arrays(
            [merged, pa.nulls(len(chunk) - len(merged), merged.type)]
        )
        return {
            "entry": padded,
            **{name: entries[name] for name in ("doc_id", "row_no", "sha256")},
        }


def _build_index(
    entries: DataFrame, bucket_bytes: int, location: str | None
) -> HashIndex:
    spark = entries.sparkSession
    slots = grow_directory(_bytes_per_prefix(entries, bucket_bytes), bucket_bytes)
    directory = Lookup.of(spark.createDataFrame(slots), ["slot"])
    slot = _key_prefix(len(slots).bit_length() - 1)

    def assign_buckets(df: DataFrame) -> DataFrame:
        return directory.attach(df.withColumn("slot", slot))

    shuffle_input = entries
    if slots["pages"].to_numpy().max() > 1:
        # Splitting cannot fix skew from duplicate texts, so salt across overflow pages and pre-aggregate first.
        salt = F.pmod(F.xxhash64("doc_id", "row_no"), "pages")
        overflow = (
            assign_buckets(entries)
            .where("pages > 1")
            .repartition("bucket", salt)
            .select(entries.columns)
        )
        preaggregated = materialize(
            map_groups(overflow, ["key"], _merge_duplicates, _ENTRY_SCHEMA), "zstd"
        )
        shuffle_input = (
            assign_buckets(entries)
            .where("pages = 1")
            .select(entries.columns)
            .union(preaggregated)
        )
    bucketed = (
        assign_buckets(shuffle_input)
        .repartitionById(slots["bucket"][-1].as_py() + 1, "bucket")
        .select(entries.columns)
    )
    deduplicated = map_groups(bucketed, ["key"], _merge_duplicates, _ENTRY_SCHEMA)
    if location is None:
        return HashIndex(directory.rows, materialize(deduplicated, "zstd"))
    deduplicated.write.parquet(f"{location}/entries", compression="zstd")
    directory.rows.write.parquet(f"{location}/directory")
    return read_index(spark, location)


def _bytes_per_prefix(entries: DataFrame, bucket_bytes: int) -> np.ndarray:
    """Return the total bytes per key prefix, using prefixes slightly longer than evenly filled buckets would need."""
    sizes = materialize(
        entries.select(
            "key", (F.length("content").cast("bigint") + _ENTRY_BYTES).alias("bytes")
        )
    )
    [(total_bytes,)] = sizes.agg(F.sum("bytes")).collect()
    depth = min(
        math.ceil((total_bytes or 0) / bucket_bytes).bit_length() + 1, _MAX_DEPTH
    )
    prefix_totals = (
        sizes.groupBy(_key_prefix(depth).alias("prefix"))
        .agg(F.sum("bytes").alias("bytes"))
        .toArrow()
    )
    prefix_bytes = np.zeros(1 << depth, np.int64)
    prefix_bytes[prefix_totals["prefix"].to_numpy()] = prefix_totals["bytes"].to_numpy()
    return prefix_bytes


def _key_prefix(depth: int) -> Column:
    return F.shiftright("key", _KEY_BITS - depth)


def _merge_duplicates(entries: pa.RecordBatch) -> Columns:
    """Return the top-ranked entry for each distinct text, in first-seen order, with ``copies`` summed."""
    chains: dict[int, list[tuple[bytes, int]]] = {}
    id_counter, group_ids = count(), []
    for key, content in zip(
        entries["key"].to_numpy().tolist(), as_bytes(entries["content"]), strict=True
    ):
        chain = chains.setdefault(key, [])
        group_id = next(
            (seen_id for seen_content, seen_id in chain if seen_content == content),
            None,
        )
        if group_id is None:
            chain.append((content, group_id := next(id_counter)))
        group_ids.append(group_id)
    sort_keys = [
        ("chars", "descending"),
        ("doc_id", "ascending"),
        ("row_no", "ascending"),
    ]
    sorted_indices = pc.sort_indices(entries, sort_keys).to_numpy()
    _, first_indices = np.unique(np.array(group_ids)[sorted_indices], return_index=True)
    retained = entries.take(sorted_indices[first_indices])
    copies = np.bincount(group_ids, entries["copies"].to_numpy()).astype(np.int64)
    return {
        **{name: retained[name] for name in retained.schema.names},
        "copies": copies,
    }
