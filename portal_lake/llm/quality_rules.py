"""Filter documents by weak supervision: rules vote or abstain, and a label model weights the votes by rule accuracy.

No single rule is decisive, so an unusual but good text can fail one and still pass. All row processing uses Spark SQL.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.llm.columns import (
    restore_input_columns,
    doc_id,
    alias_input_columns,
    text_or_empty,
)
from portal_lake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from portal_lake.llm.text_statistics import with_text_statistics
from portal_lake.workspace import materialize


@dataclass(frozen=True)
class Rule:
    """A labeling function: votes bad or good using SQL predicates on text statistics, or abstains if neither holds."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.05 * n_words",
    ),
    Rule(
        "stop_words",
        "n_stop_words + 0.5 < 0.05 * n_words",
        "n_stop_words > 0.1 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    Rule("capitals", "n_upper_words > 0.3 * n_words", "n_upper_words < 0.1 * n_words"),
    Rule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "sentences",
        "n_sentence_ends + 1 < 0.01 * n_words",
        "n_sentence_ends > 0.03 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.87)",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines > 2",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.05 * n_words",
    ),
)


@dataclass(frozen=True)
class QualityCriteria:
    """Rules and thresholds for the quality filter.

    A document fails the base check if it has fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them are in repeated n-grams. Otherwise it passes if the ``rules`` give it a quality probability of at least
    ``min_probability``.
    """

    rules: Sequence[Rule] = DEFAULT_RULES
    min_probability: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30


@dataclass(frozen=True)
class QualityResult:
    """Per-document ``verdicts`` and the fitted ``model``, which holds each rule's estimated accuracy."""

    model: LabelModel
    verdicts: DataFrame


def evaluate_quality(
    docs: DataFrame, standard: QualityCriteria = QualityCriteria()
) -> QualityResult:
    """Evaluate each document against the quality criteria.

    Each result row has ``doc_id``, the text statistics and ``broken_rules, quality_probability, base_failed, kept``.
    Rule accuracies are estimated from all rows, without labels.

    Null or empty text has no words and fails the base check. Text is never truncated. Each row is evaluated and
    counted separately, including duplicates and rows with a null id, and identical texts get identical results.
    Other columns are ignored. Empty input returns no rows and a model with its initial estimates.
    """
    return _apply_quality_rules(
        with_text_statistics(docs.select(doc_id(), "text"), text_or_empty()).drop(
            "text"
        ),
        standard,
    )


def filter_documents(
    docs: DataFrame, standard: QualityCriteria = QualityCriteria()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns. Rows are materialized but not shuffled."""
    results = _apply_quality_rules(
        with_text_statistics(alias_input_columns(docs), text_or_empty()), standard
    ).verdicts
    return restore_input_columns(results.where("kept"), docs)


def _apply_quality_rules(rows: DataFrame, standard: QualityCriteria) -> QualityResult:
    text_stats = materialize(rows)
    votes = [rule.vote() for rule in standard.rules]
    model = LabelModel.fit(text_stats, votes)
    broken_rules = F.array_compact(
        F.array(*(F.when(rule.vote() == BAD, rule.name) for rule in standard.rules))
    )
    n_words = F.col("n_words")
    is_repetitive = (
        100 * F.col("n_repeat_words") > standard.max_repeat_percent * n_words
    )
    results = text_stats.withColumns(
        {
            "broken_rules": broken_rules,
            "quality_probability": model.probability(votes),
            "base_failed": (n_words < standard.min_words) | is_repetitive,
        }
    ).withColumn(
        "kept",
        ~F.col("base_failed")
        & (F.col("quality_probability") >= standard.min_probability),
    )
    return QualityResult(model, results)
