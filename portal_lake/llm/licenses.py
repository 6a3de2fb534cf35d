"""Detect license texts and notices in documents by patience alignment against templates."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import evaluate_once
from portal_lake.llm.batches import Columns, as_strings, map_texts
from portal_lake.llm.columns import doc_id, text_or_empty
from portal_lake.llm.license_templates import Template, default_templates
from portal_lake.llm.patience import align

_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
_SPELLINGS = {"licence": "license", "licenced": "licensed"}
# Cap a span's length relative to its template so that scattered common words do not add up to a match.
_MAX_SPAN_RATIO = 1.5
_SLACK_WORDS = 3

_MATCHES_SCHEMA = "array<struct<license string, category string, coverage double, start int, stop int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id, license, category, coverage, matches`` for each row of ``docs``; other columns are ignored.

    A span matches if its alignment covers at least ``min_coverage`` of a template's words and all of its keywords,
    ignoring case and punctuation. ``matches`` lists the spans with their code point offsets, ranked by matched minus
    missing words (descending), then position, then license. Where spans overlap, only the best is kept.
    ``license``, ``category`` and ``coverage`` describe the best match, or are null, null and 0 if there is none.

    Null or empty text has no matches, and long text is never truncated. Rows are scanned independently, including
    duplicates and rows with a null id. Empty input returns no rows.
    """
    patterns = [
        _Pattern.of(template)
        for template in (default_templates() if templates is None else templates)
    ]
    lowercase_df = docs.select(doc_id(), text_or_empty()).select(
        "*", evaluate_once(F.lower("text")).alias("lowered")
    )
    candidate_ids = _candidate_patterns(patterns, F.col("lowered"), min_coverage)
    candidates_df = lowercase_df.select(
        "doc_id", "text", evaluate_once(candidate_ids).alias("possible")
    )
    # Only send text to the Python workers if it has at least one candidate template.
    texts_df = candidates_df.withColumn(
        "text", F.when(F.size("possible") > 0, F.col("text")).otherwise("")
    )
    matches_df = map_texts(
        texts_df,
        partial(_scan, patterns, min_coverage),
        f"doc_id bigint, matches {_MATCHES_SCHEMA}",
    )
    best = F.get("matches", 0)
    coverage = F.coalesce(best.coverage, F.lit(0.0)).alias("coverage")
    return matches_df.select(
        "doc_id",
        best.license.alias("license"),
        best.category.alias("category"),
        coverage,
        "matches",
    )


class _Match(NamedTuple):
    """A template match that sorts best first. ``first`` and ``last`` are word offsets."""

    shortfall: int
    first: int
    license: str
    last: int
    category: str
    coverage: float


@dataclass(frozen=True)
class _Pattern:
    template: Template
    words: list[str]
    key_words: list[str]

    @classmethod
    def of(cls, template: Template) -> "_Pattern":
        words, keywords = (
            list(map(_normalize_spelling, _WORD.findall(text)))
            for text in (template.wording, template.key_words)
        )
        if not words or not set(keywords) <= set(words):
            raise ValueError(
                f"a template of {template.license} needs a wording in which its key words occur"
            )
        return cls(template, words, keywords)

    def witnesses(
        self, min_coverage: float, frequency: Callable[[str], int] = lambda word: 0
    ) -> list[str]:
        """Select enough prefix-filter words (rarest first, then longest) that every match contains at least one."""
        counts = Counter(self.words)
        prefix_words = []
        remaining = len(self.words)
        for word in sorted(counts, key=lambda word: (frequency(word), -len(word))):
            prefix_words.append(word)
            remaining -= counts[word]
            if remaining / len(self.words) < min_coverage:
                break
        return prefix_words

    def matches(
        self, words: list[str], positions: dict[str, list[int]], min_coverage: float
    ) -> Iterator[_Match]:
        """Align outward from each occurrence of the text's rarest keyword or, without keywords, of any prefix word."""

        def frequency(word: str) -> int:
            return len(positions[word])

        anchors = (
            [min(self.key_words, key=frequency)]
            if self.key_words
            else self.witnesses(min_coverage, frequency)
        )
        seeds = (
            (pos, template_pos)
            for template_pos, word in enumerate(self.words)
            if word in anchors
            for pos in positions[word]
        )
        for pos, template_pos in seeds:
            head = self.words[:template_pos][::-1]
            tail = self.words[template_pos + 1 :]
            before = align(
                words[max(pos - _max_match_length(head), 0) : pos][::-1], head
            )
            after = align(words[pos + 1 : pos + 1 + _max_match_length(tail)], tail)
            aligned = [
                *(pos - 1 - i for i, _ in reversed(before)),
                pos,
                *(pos + 1 + i for i, _ in after),
            ]
            coverage = len(aligned) / len(self.words)
            if coverage >= min_coverage and set(self.key_words) <= {
                words[i] for i in aligned
            }:
                cost = len(self.words) - 2 * len(aligned)
                template = self.template
                yield _Match(
                    cost,
                    aligned[0],
                    template.license,
                    aligned[-1],
                    template.category,
                    coverage,
                )


def _max_match_length(template_words: list[str]) -> int:
    return int(_MAX_SPAN_RATIO * len(template_words)) + _SLACK_WORDS


def _normalize_spelling(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SPELLINGS.get(word, word)


def _candidate_patterns(
    patterns: Sequence[_Pattern], lowercase_text: Column, min_coverage: float
) -> Column:
    """Return the indices of patterns for which the text contains all keywords and a prefix word as substrings."""

    def contains(word: str) -> Column:
        spellings = [
            word,
            *(
                variant
                for variant, canonical in _SPELLINGS.items()
                if canonical == word
            ),
        ]
        return reduce(or_, map(lowercase_text.contains, spellings))

    def may_match(pattern: _Pattern) -> Column:
        prefix_words = pattern.witnesses(min_coverage)
        prefix_checks = (
            [reduce(or_, map(contains, prefix_words))]
            if set(prefix_words).isdisjoint(pattern.key_words)
            else []
        )
        return reduce(and_, [*map(contains, pattern.key_words), *prefix_checks])

    pattern_ids = F.array(
        *(F.when(may_match(pattern), i) for i, pattern in enumerate(patterns))
    )
    return F.array_except(
        pattern_ids.cast("array<int>"), F.array(F.lit(None).cast("int"))
    )


def _scan(
    patterns: Sequence[_Pattern], min_coverage: float, chunk: pa.RecordBatch
) -> Columns:
    rows = zip(as_strings(chunk["text"]), chunk["possible"].to_pylist(), strict=True)
    matches = [
        _best_matches(text, [patterns[i] for i in candidate_ids], min_coverage)
        for text, candidate_ids in rows
    ]
    return {"doc_id": chunk["doc_id"], "matches": matches}


def _best_matches(
    text: str, patterns: Sequence[_Pattern], min_coverage: float
) -> list[tuple]:
    tokens = list(_WORD.finditer(text))
    words = [_normalize_spelling(word[0]) for word in tokens]
    positions = defaultdict(list)
    for pos, word in enumerate(words):
        positions[word].append(pos)
    selected, covered_positions = [], set()
    for match in sorted(
        match
        for pattern in patterns
        for match in pattern.matches(words, positions, min_coverage)
    ):
        span = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            start = tokens[match.first].start()
            stop = tokens[match.last].end()
            selected.append(
                (match.license, match.category, match.coverage, start, stop)
            )
    return selected
