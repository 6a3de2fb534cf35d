"""Train an ordinal quality classifier on rated documents and use it to score a corpus.

A linear model over hashed features scores each text, and ordered thresholds convert the score into a probability
for each grade.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.llm.batches import Columns, map_texts
from portal_lake.llm.columns import doc_id, text_or_empty
from portal_lake.llm.cumulative_link import CumulativeLink
from portal_lake.llm.text_features import SparseRows, hash_text_features
from portal_lake.operators.joins import Lookup

# Features whose scale falls below this fraction of the maximum are excluded from subsequent fits.
_MIN_FEATURE_SCALE = 0.01


@dataclass(frozen=True)
class GradeModel:
    """An ordinal regression model and the ``grades`` seen in training, in ascending order."""

    grades: tuple[int, ...]
    feature_bits: int
    link: CumulativeLink

    def score(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return ``doc_id, score, expected_grade, tail_probability, kept`` for each row; other columns are ignored.

        ``tail_probability`` is the probability of ``min_grade`` or higher, and a row is ``kept`` if that is at least
        ``min_probability``. Null or empty text scores 0, and text is never truncated. Rows are scored independently,
        including duplicates and rows with a null id. A model trained on no ratings returns null estimates and keeps
        every row. Empty input returns no rows.
        """
        bits = self.feature_bits
        weights = self.link.weights

        def score_chunk(chunk: pa.RecordBatch) -> Columns:
            return {
                "doc_id": chunk["doc_id"],
                "score": hash_text_features(chunk["text"], bits).times(weights),
            }

        expected_grade = tail_prob = F.lit(None)
        if self.grades:
            tail_probs = [
                F.lit(1.0),
                *(
                    1 / (1 + F.exp(threshold - F.col("score")))
                    for threshold in self.link.thresholds.tolist()
                ),
            ]
            grade_steps = np.diff(self.grades, prepend=0).tolist()
            expected_grade = sum(
                step * prob for step, prob in zip(grade_steps, tail_probs, strict=True)
            )
            tail_prob = [*tail_probs, F.lit(0.0)][
                np.searchsorted(self.grades, min_grade)
            ]
        return map_texts(
            _valid_texts(docs), score_chunk, "doc_id bigint, score double"
        ).withColumns(
            {
                "expected_grade": expected_grade.cast("double"),
                "tail_probability": tail_prob.cast("double"),
                "kept": F.coalesce(tail_prob >= min_probability, F.lit(True)),
            }
        )


def fit_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = 10_000,
    feature_bits: int = 18,
    penalty: float = 0.01,
    iterations: int = 150,
    refits: int = 3,
    seed: int = 42,
) -> GradeModel:
    """Fit a model to ``ratings``, which has a ``doc_id`` and an integer ``grade`` (higher is better).

    Training runs on the driver with at most ``max_training_rows`` rated documents, sampled by a hash of ``seed`` and
    their id. Ratings that contain nulls or refer to unknown documents are ignored. Documents are deduplicated by
    id, using the lowest grade and the lexicographically smallest text.

    Each of the ``refits`` increases regularization on low-weight features, so the final model relies on a few
    predictive words rather than the many that merely co-occur with them.
    """
    doc_grades = (
        ratings.select(doc_id(), F.col("grade").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
        .join(docs.select(doc_id()).distinct(), "doc_id")
    )
    sample = Lookup.of(
        doc_grades.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
            max_training_rows
        ),
        ["doc_id"],
    )
    training_docs = (
        sample.attach(_valid_texts(docs))
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
    )

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        rows = hash_text_features(chunk["text"], feature_bits)
        columns, values = (
            pa.ListArray.from_arrays(rows.bounds, entries)
            for entries in (rows.columns, rows.values)
        )
        return {
            "doc_id": chunk["doc_id"],
            "grade": chunk["grade"],
            "columns": columns,
            "values": values,
        }

    schema = "doc_id bigint, grade int, columns array<int>, values array<float>"
    examples = (
        map_texts(training_docs, extract_features, schema).toArrow().sort_by("doc_id")
    )
    columns = examples["columns"].combine_chunks()
    values = examples["values"].combine_chunks()
    features = SparseRows(
        columns.offsets.to_numpy(),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    grades, levels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    relevance = _feature_relevance(features, 1 << feature_bits, levels)
    link = _fit_scaled(features, relevance, levels, penalty, iterations)
    for _ in range(refits):
        link = _fit_scaled(
            features,
            np.sqrt(relevance * np.abs(link.weights)),
            levels,
            penalty,
            iterations,
        )
    return GradeModel(tuple(grades.tolist()), feature_bits, link)


def _fit_scaled(
    features: SparseRows,
    scales: np.ndarray,
    levels: np.ndarray,
    penalty: float,
    iterations: int,
) -> CumulativeLink:
    """Fit with stronger regularization for smaller ``scales``. The returned weights apply to the unscaled features."""
    scales = scales / (scales.max() or 1)
    is_selected = scales >= _MIN_FEATURE_SCALE
    weights = np.zeros(len(scales))
    selected = features.only(is_selected)
    scales = scales[is_selected].astype(np.float32)
    scaled = replace(selected, values=selected.values * scales[selected.columns])
    link = CumulativeLink.fit(scaled, len(scales), levels, penalty, iterations)
    weights[is_selected] = link.weights * scales
    return replace(link, weights=weights)


def _feature_relevance(
    features: SparseRows, n_features: int, levels: np.ndarray
) -> np.ndarray:
    """Return the square root of each feature's chi-squared statistic across grades, normalized to [0, 1].

    Scaling by this score penalizes the many uninformative features more heavily than the few predictive ones.
    """
    entry_levels = np.repeat(levels.astype(np.int32), np.diff(features.bounds))
    total_counts = np.bincount(features.columns, minlength=n_features)
    chi_squared = np.zeros(n_features)
    for level, row_count in enumerate(np.bincount(levels)):
        observed = np.bincount(
            features.columns[entry_levels == level], minlength=n_features
        )
        expected = total_counts * row_count / len(levels)
        chi_squared += (observed - expected) ** 2 / (expected + 1)
    return np.sqrt(chi_squared / (chi_squared.max() or 1)).astype(np.float32)


def _valid_texts(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), F.make_valid_utf8(text_or_empty()).alias("text"))
