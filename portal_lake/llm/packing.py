"""Pack documents into training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each set bit in a document's length becomes one piece. Each piece is its own sequence, so sequences never cross
document boundaries or need padding. Sequences are bucketed by length, and each bucket is split into batches with
the same number of tokens.
"""

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.llm.batches import Columns, map_texts, offsets, from_byte_buffer
from portal_lake.llm.columns import doc_id, text_or_empty
from portal_lake.llm.tokenizing import TextEncoder
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import Ordered, preceding_sum
from portal_lake.settings import MIB
from portal_lake.workspace import materialize

# Larger chunks let the encoder take advantage of more repeated words.
_CHUNK_BYTES = 4 * MIB

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary, place_in_task bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    max_length: int = 1024,
    end_id: int = 0,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Return one row per sequence: ``doc_id, start, length, doc_tokens, token_ids, sequence_id, batch_id``.

    Each document is tokenized, terminated with ``end_id`` and split into as many ``max_length`` pieces as fit, then
    one piece per set bit of the remainder, longest first. ``token_ids`` stores a piece as little-endian 32-bit
    integers. Sequence and batch ids are consecutive from 0: longest bucket first, in input order within a bucket.
    All sequences in a batch have the same length, and every batch except the last in a bucket has ``batch_tokens``
    tokens. Token data is never shuffled.

    Null or empty text produces the single piece ``[end_id]``, and text is never truncated. Rows are packed
    independently, including duplicates and rows with a null id. Other columns are ignored. Empty input returns
    no rows.
    """
    if (
        max_length.bit_count() != 1
        or batch_tokens < max_length
        or batch_tokens % max_length
    ):
        raise ValueError("max_length must be a power of two that divides batch_tokens")
    texts = docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
    encoder = TextEncoder(tokenizer_file).broadcast(docs.sparkSession)
    split_docs = map_texts(
        texts,
        _DocumentSplitter(encoder, max_length, end_id),
        _PIECE_SCHEMA,
        _CHUNK_BYTES,
    )
    pieces = materialize(split_docs.withColumn("task", F.spark_partition_id()))
    index_in_bucket = F.col("before_task") + F.col("place_in_task")
    return (
        _compute_sequence_offsets(pieces, batch_tokens)
        .attach(pieces)
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "token_ids",
            (F.col("first_sequence") + index_in_bucket).alias("sequence_id"),
            (
                F.col("first_batch")
                + F.floor(index_in_bucket * F.col("length") / batch_tokens)
            ).alias("batch_id"),
        )
    )


class _DocumentSplitter:
    """Splits one task's documents into pieces, keeping a running count for each piece length."""

    def __init__(self, encoder: Broadcast[TextEncoder], max_length: int, end_id: int):
        self._encoder, self._end_id = encoder, end_id
        self._lengths = max_length >> np.arange(max_length.bit_length())
        self._cut_so_far = dict.fromkeys(self._lengths.tolist(), 0)

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        token_ids, token_counts = self._encoder.value.encode(chunk["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), self._end_id)
        doc_tokens = token_counts + 1
        piece_counts = doc_tokens[:, None] // self._lengths
        piece_counts[:, 1:] %= 2
        doc_indices = np.repeat(np.arange(len(chunk)), piece_counts.sum(axis=1))
        piece_lengths = np.repeat(
            np.tile(self._lengths, len(chunk)), piece_counts.ravel()
        )
        bounds = offsets(piece_lengths)
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": bounds[:-1] - offsets(doc_tokens)[doc_indices],
            "length": piece_lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "token_ids": from_byte_buffer(token_ids, bounds),
            "place_in_task": self._count(piece_lengths),
        }

    def _count(self, lengths: np.ndarray) -> np.ndarray:
        positions = np.empty_like(lengths)
        for length, running_count in self._cut_so_far.items():
            indices = np.flatnonzero(lengths == length)
            positions[indices] = running_count + np.arange(len(indices))
            self._cut_so_far[length] += len(indices)
        return positions


def _compute_sequence_offsets(pieces: DataFrame, batch_tokens: int) -> Lookup:
    """Compute each task's sequence offset within each bucket, and the bucket's first sequence and batch ids."""
    counts = materialize(pieces.groupBy("length", "task").count())
    task_offsets = (
        Ordered.of(counts, ["length"], ["task"])
        .with_running(before_task=preceding_sum(F.col("count")))
        .rows
    )
    first_sequence = first_batch = F.lit(0).cast("bigint")
    for length, sequence_count in counts.groupBy("length").sum("count").collect():
        is_later_bucket = F.col("length") < length
        first_sequence += F.when(is_later_bucket, sequence_count).otherwise(0)
        first_batch += F.when(
            is_later_bucket, -(-sequence_count * length // batch_tokens)
        ).otherwise(0)
    bucket_offsets = {"first_sequence": first_sequence, "first_batch": first_batch}
    return Lookup.of(
        task_offsets.withColumns(bucket_offsets).drop("count"), ["length", "task"]
    )
