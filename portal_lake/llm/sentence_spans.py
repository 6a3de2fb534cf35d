"""Deduplicate passages by hashing sliding spans of consecutive sentences and sliding windows of words."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from portal_lake.functions.evaluation import let
from portal_lake.llm.batches import (
    Columns,
    BatchTransform,
    concat_ranges,
    run_bounds,
    text_chunks,
)
from portal_lake.llm.columns import (
    restore_input_columns,
    doc_id,
    alias_input_columns,
    text_or_empty,
)
from portal_lake.llm.cuts import remaining_ranges, with_cuts
from portal_lake.llm.sentences import PlacedWords, Sentences
from portal_lake.llm.stretches import split_seeded_segments
from portal_lake.operators.joins import Lookup
from portal_lake.sources.tasks import map_batches
from portal_lake.workspace import materialize

_DIGEST_COLUMNS = ("digest_high", "digest_low")
# Sort key that defines corpus order. ``version`` distinguishes different texts with the same id.
_POSITION_COLUMNS = ("doc_id", "version", "start")
_SPAN_SCHEMA = "digest_high bigint, digest_low bigint, doc_id bigint, version int, start int, stop int, is_later boolean"
# Each task flags duplicates locally in blocks of about this many spans (18 MB) before the shuffle.
_SPANS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class SpanConfig:
    """Span size settings. A span starts at every sentence and covers ``sentences`` consecutive sentences.

    Short sentences repeat by chance, so a span is extended until it has ``min_words`` words. Long ones do not, so
    fewer sentences also form a span once they reach ``enough_words`` words.

    A sentence longer than ``max_sentence_words``, as in a transcript or keyword list, is split at content-defined
    boundaries and treated as multiple sentences.

    Every window of ``passage_words`` consecutive words is also a span. A duplicate of at least that length is
    therefore removed in full, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 24
    enough_words: int = 30
    max_sentence_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.passage_words < 1:
            raise ValueError("a passage needs a word")


def remove_repeated_spans(
    docs: DataFrame, shape: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``docs`` all words covered by a span that occurs earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Spans match if they have the same
    words, compared by a 128-bit digest of the word hashes. Each word is removed with its trailing whitespace; all
    other text is unchanged. Adds ``removed_chars`` and ``removed_spans``, the removed UTF-8 byte ranges of the
    original text.

    All rows and other columns are preserved, except that added columns overwrite input columns of the same name.
    Null text stays null, and long texts are never truncated. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are separate documents, ordered by text hash.
    Rows with a null id are left unchanged and do not affect other rows. Empty input returns no rows.
    """
    version = F.hash("text").alias("version")
    texts = (
        docs.select(doc_id(), text_or_empty())
        .where(F.col("doc_id").isNotNull())
        .select("*", version)
    )
    duplicates = _find_duplicate_spans(texts, shape).unionByName(
        _find_duplicate_passages(texts, shape.passage_words)
    )
    cleaned = with_cuts(
        alias_input_columns(docs).select("*", version), duplicates, "doc_id", "version"
    )
    cleaned = cleaned.withColumn("rest", _remove_ranges(F.col("text"), F.col("cuts")))
    removed_chars = F.coalesce(F.length("text") - F.length("rest"), F.lit(0)).cast(
        "bigint"
    )
    return restore_input_columns(
        cleaned,
        docs,
        text=F.col("rest"),
        removed_chars=removed_chars,
        removed_spans=F.col("cuts"),
    )


def _find_duplicate_spans(texts: DataFrame, shape: SpanConfig) -> DataFrame:
    """Return every occurrence of each span after the first, using a single shuffle.

    Only the first occurrence in each block is shuffled, so a passage found in every document contributes just one
    row per block to the shuffle.
    """
    spans = materialize(
        map_batches(
            texts, partial(_hash_in_blocks, partial(_hash_spans, shape)), _SPAN_SCHEMA
        )
    )
    rank = F.rank().over(
        Window.partitionBy(*_DIGEST_COLUMNS).orderBy(*_POSITION_COLUMNS)
    )
    return spans.union(
        spans.where(~F.col("is_later")).withColumn("is_later", rank > 1)
    ).where("is_later")


def _find_duplicate_passages(texts: DataFrame, size: int) -> DataFrame:
    """Return ranges covering exactly the windows of ``size`` words that occur earlier in the corpus.

    Windows are first compared by segment. A segment that duplicates an earlier one is removed in full. Any other
    segment can only share a window with a different segment that has the same seed (``has_rival``), so only these
    candidates are expanded into individual windows.
    """
    matched = materialize(_match_segments(texts, size).where("is_later OR has_rival"))
    candidates = matched.where("NOT is_later").groupBy("doc_id", "version")
    lookup = Lookup.of(
        candidates.agg(F.collect_set(F.struct("start", "stop")).alias("rivals")),
        ["doc_id", "version"],
    )
    windows = map_batches(
        lookup.attach(texts),
        partial(_hash_in_blocks, partial(_hash_windows, size)),
        _SPAN_SCHEMA,
    )
    window_spec = Window.partitionBy(
        *_DIGEST_COLUMNS, _salt_if_resolved(F.col("is_later"))
    ).orderBy(*_POSITION_COLUMNS)
    ranked = windows.withColumn(
        "is_later", F.col("is_later") | (F.rank().over(window_spec) > 1)
    )
    return ranked.unionByName(matched.drop("has_rival")).where("is_later")


def _match_segments(texts: DataFrame, size: int) -> DataFrame:
    """Return all segments, flagged for duplicates (``is_later``) and seed collisions (``has_rival``).

    For each seed, only one row per block takes part in the cross-block comparison.
    """
    segments = map_batches(
        texts,
        partial(_hash_segments_in_blocks, size),
        f"{_SPAN_SCHEMA}, has_rival boolean, is_settled boolean",
    )
    seed, content_hash = map(F.col, _DIGEST_COLUMNS)
    window_spec = Window.partitionBy(seed, "apart").orderBy(*_POSITION_COLUMNS)
    full_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = (F.rank().over(window_spec) > 1) & (
        content_hash == F.first(content_hash).over(full_frame)
    )
    has_collision = F.min(content_hash).over(full_frame) != F.max(content_hash).over(
        full_frame
    )
    flags = {
        "is_later": F.col("is_later") | is_duplicate,
        "has_rival": F.max("has_rival").over(full_frame) | has_collision,
    }
    return (
        segments.withColumn("apart", _salt_if_resolved(F.col("is_settled")))
        .withColumns(flags)
        .drop("apart", "is_settled")
    )


def _salt_if_resolved(is_resolved: Column) -> Column:
    """Return a salt key that spreads rows already resolved within their block across partitions to avoid skew."""
    return F.when(is_resolved, F.col("doc_id"))


def _hash_segments_in_blocks(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _hash_in_blocks(partial(_hash_segments, size), batches):
        seeds = block[_DIGEST_COLUMNS[0]].to_numpy()
        distinct_rows = np.flatnonzero(
            ~block["is_later"].to_numpy(zero_copy_only=False)
        )
        distinct_rows = distinct_rows[np.argsort(seeds[distinct_rows])]
        bounds = run_bounds(seeds[distinct_rows])
        has_collision = np.zeros(len(block), bool)
        is_resolved = np.ones(len(block), bool)
        has_collision[distinct_rows] = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
        is_resolved[distinct_rows[bounds[:-1]]] = False
        yield block.append_column("has_rival", pa.array(has_collision)).append_column(
            "is_settled", pa.array(is_resolved)
        )


def _hash_in_blocks(
    hash_chunk: BatchTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for chunk in text_chunks(batches):
        block.append(pa.record_batch(hash_chunk(chunk)))
        if sum(map(len, block)) >= _SPANS_PER_BLOCK:
            yield _flag_duplicates(pa.concat_batches(block))
            block.clear()
    if block:
        yield _flag_duplicates(pa.concat_batches(block))


def _flag_duplicates(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Return the distinct rows of ``spans``, with ``is_later`` set on all but the first occurrence of each digest."""
    digest_high = spans[_DIGEST_COLUMNS[0]].to_numpy()
    digest_order = np.argsort(digest_high)
    counts = np.diff(run_bounds(digest_high[digest_order]))
    candidates = digest_order[np.repeat(counts > 1, counts)]
    keys = np.stack(
        [
            spans[name].to_numpy()[candidates]
            for name in (*_DIGEST_COLUMNS, *_POSITION_COLUMNS)
        ]
    )
    order = np.lexsort(keys[::-1])
    candidates, keys = candidates[order], keys[:, order]
    is_duplicate = np.zeros(len(spans), bool)
    is_distinct = np.ones(len(spans), bool)
    is_duplicate[
        np.delete(candidates, run_bounds(*keys[: len(_DIGEST_COLUMNS)])[:-1])
    ] = True
    is_distinct[np.delete(candidates, run_bounds(*keys)[:-1])] = False
    return spans.append_column("is_later", pa.array(is_duplicate)).filter(is_distinct)


def _hash_spans(shape: SpanConfig, chunk: pa.RecordBatch) -> Columns:
    sentences = Sentences.of(chunk["text"], shape.max_sentence_words)
    bounds = sentences.word_bounds
    rows = sentences.rows
    min_stops, sufficient_stops = (
        np.searchsorted(bounds, bounds[:-1] + size)
        for size in (shape.min_words, shape.enough_words)
    )
    full_stops = np.maximum(np.arange(len(rows)) + shape.sentences, min_stops)
    early_stops = np.minimum(full_stops, sufficient_stops)
    text_ends = np.searchsorted(rows, rows, "right")
    early_starts = np.flatnonzero(early_stops <= text_ends)
    full_starts = np.flatnonzero((early_stops < full_stops) & (full_stops <= text_ends))
    # Duplicate spans of at least ``passage_words`` words are already covered by the word windows.
    full_starts = full_starts[
        bounds[full_stops[full_starts]] - bounds[full_starts] < shape.passage_words
    ]
    starts = np.append(early_starts, full_starts)
    stops = np.append(early_stops[early_starts], full_stops[full_starts])
    digests = _digests(sentences.words, bounds[starts], bounds[stops])
    return _span_columns(
        chunk,
        digests,
        rows[starts],
        sentences.starts[starts],
        sentences.stops[stops - 1],
    )


def _hash_segments(size: int, chunk: pa.RecordBatch) -> Columns:
    """Hash each segment, using its seed as the high half of the digest and its content hash as the low half."""
    words = PlacedWords.of(chunk["text"])
    seeds, starts, stops = split_seeded_segments(words, size)
    content_hashes = np.fromiter(
        map(xxh3_64_intdigest, _slices(words.hashes, starts, stops)),
        np.uint64,
        len(starts),
    )
    return _span_columns(
        chunk,
        np.stack([seeds, content_hashes]).view(np.int64),
        *words.located(starts, stops),
    )


def _hash_windows(size: int, chunk: pa.RecordBatch) -> Columns:
    words = PlacedWords.of(chunk["text"])
    candidates = chunk["rivals"]
    rows = pc.list_parent_indices(candidates).to_numpy()
    segment_starts, segment_stops = (
        words.number_at(rows, offsets.to_numpy())
        for offsets in candidates.flatten().flatten()
    )
    starts = concat_ranges(segment_starts, segment_stops - segment_starts - size + 1)
    return _span_columns(
        chunk,
        _digests(words.hashes, starts, starts + size),
        *words.located(starts, starts + size),
    )


def _slices(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[memoryview]:
    view = memoryview(word_hashes)
    return (view[span] for span in map(slice, starts.tolist(), stops.tolist()))


def _digests(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    return (
        np.frombuffer(
            b"".join(map(xxh3_128_digest, _slices(word_hashes, starts, stops))),
            np.int64,
        )
        .reshape(-1, 2)
        .T
    )


def _span_columns(
    chunk: pa.RecordBatch,
    digests: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> Columns:
    return {
        **dict(zip(_DIGEST_COLUMNS, digests, strict=True)),
        **{name: chunk[name].take(rows) for name in ("doc_id", "version")},
        "start": starts.astype(np.int32),
        "stop": stops.astype(np.int32),
    }


def _remove_ranges(text: Column, byte_ranges: Column) -> Column:
    def concat_remaining(content: Column) -> Column:
        remaining = remaining_ranges(byte_ranges, F.length(content))
        parts = F.transform(
            remaining,
            lambda part: content.substr(part.position, part.length).cast("string"),
        )
        return F.array_join(parts, "")

    return F.when(text.isNull() | (F.size(byte_ranges) == 0), text).otherwise(
        let(text.cast("binary"), concat_remaining)
    )
