"""Estimate labeling function accuracies without ground-truth labels (Dawid and Skene, 1979)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Spark aggregates the rows to one count per vote pattern, so this caps the collected result at 3 ** 12 rows.
_MAX_LABELING_FUNCTIONS = 12
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9
# Pseudo-count that smooths each estimate toward its initial value. It only matters for very small tables.
_PRIOR_ROWS = 10

VotePatterns = Sequence[tuple[Sequence[int], int]]


@dataclass(frozen=True)
class Accuracy:
    """A labeling function's accuracy on good rows and on bad rows, excluding abstentions."""

    on_good: float = 0.99
    on_bad: float = 0.4

    def evidence(self, vote: int) -> float:
        """Return the vote's log-likelihood ratio (good vs. bad), or 0 if abstaining or no better than chance."""
        if vote == ABSTAIN or self.on_good + self.on_bad <= 1:
            return 0.0
        return math.log(
            self.on_good / (1 - self.on_bad)
            if vote == GOOD
            else (1 - self.on_good) / self.on_bad
        )


@dataclass(frozen=True)
class LabelModel:
    """Binary (good/bad) label model that assumes labeling functions are independent given the true label."""

    accuracies: tuple[Accuracy, ...]
    good_share: float = 0.8

    @classmethod
    def fit(cls, df: DataFrame, votes: Sequence[Column]) -> "LabelModel":
        """Fit the model to the votes on all rows of ``df`` using expectation-maximization."""
        if not 1 <= len(votes) <= _MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"a label model takes 1 to {_MAX_LABELING_FUNCTIONS} voters"
            )
        patterns = sorted(df.groupBy(F.array(*votes)).count().collect())
        model = cls((Accuracy(),) * len(votes))
        posteriors = model._expect(patterns)
        for _ in range(_MAX_ITERATIONS):
            model = model._maximise(patterns, posteriors)
            posteriors, prev_posteriors = model._expect(patterns), posteriors
            if math.dist(posteriors, prev_posteriors) < _TOLERANCE:
                break
        return model

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good given its votes."""
        log_odds = F.lit(self._prior_log_odds)
        for vote, accuracy in zip(votes, self.accuracies, strict=True):
            log_odds += F.get(
                F.lit([accuracy.evidence(label) for label in (BAD, ABSTAIN, GOOD)]),
                vote - BAD,
            )
        return 1 / (1 + F.exp(-log_odds))

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _expect(self, patterns: VotePatterns) -> list[float]:
        log_ratios = (
            sum(map(Accuracy.evidence, self.accuracies, votes)) for votes, _ in patterns
        )
        return [
            1 / (1 + math.exp(-self._prior_log_odds - log_ratio))
            for log_ratio in log_ratios
        ]

    def _maximise(
        self, patterns: VotePatterns, posteriors: list[float]
    ) -> "LabelModel":
        good_counts = [
            count * posterior
            for (_, count), posterior in zip(patterns, posteriors, strict=True)
        ]
        bad_counts = [
            count * (1 - posterior)
            for (_, count), posterior in zip(patterns, posteriors, strict=True)
        ]

        def estimate(
            lf_index: int, weights: list[float], true_label: int, prior: float
        ) -> float:
            weighted_votes = [
                (votes[lf_index], weight)
                for (votes, _), weight in zip(patterns, weights, strict=True)
            ]
            correct, incorrect = (
                sum(weight for vote, weight in weighted_votes if vote == label)
                for label in (true_label, -true_label)
            )
            return _smoothed_rate(correct, incorrect, prior)

        accuracies = (
            Accuracy(
                estimate(i, good_counts, GOOD, Accuracy.on_good),
                estimate(i, bad_counts, BAD, Accuracy.on_bad),
            )
            for i in range(len(self.accuracies))
        )
        return LabelModel(
            tuple(accuracies),
            _smoothed_rate(sum(good_counts), sum(bad_counts), LabelModel.good_share),
        )


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + _PRIOR_ROWS * prior) / (hits + misses + _PRIOR_ROWS)
