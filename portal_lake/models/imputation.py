"""Impute missing values in an indicator table.

The model is a median polish: the sum of a measure level, a year effect and a location effect, each fitted
as the median residual of the preceding terms. Medians are robust to outliers such as misplaced decimal
points. Values are fitted on the ``asinh`` scale, which makes effects multiplicative like a log transform
but also supports zero and negative values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.operators.indicators import OBSERVATION_KEY, SERIES_KEY
from portal_lake.operators.joins import Lookup
from portal_lake.workspace import materialize

_EFFECT_KEYS = (("measure_id", "report_year"), SERIES_KEY)
_MEDIAN_ACCURACY = 1_000
# Spark's asinh and sinh overflow slightly above these limits.
_MAX_VALUE = 1e150
_MAX_LOG_VALUE = 709.0


def impute(df: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Compute an ``estimate`` for rows with a missing value and for a test set of one in ``holdout_modulus`` rows.

    ``baseline`` is the measure's median, which the estimate should outperform.
    """
    is_held_out = F.col("row_id") % holdout_modulus == 0
    split = (
        F.when(F.col("data_value").isNull(), "missing")
        .when(is_held_out, "test")
        .otherwise("train")
    )
    with_split = df.withColumn("split_name", split).select(
        "row_id", *OBSERVATION_KEY, "split_name", "data_value"
    )
    observations = materialize(with_split.dropna(subset=OBSERVATION_KEY))

    def with_effect(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
        return _median_residuals(fitted, keys).attach(
            fitted, "left", count_in=observations
        )

    fitted = with_effect(observations.withColumn("level", F.lit(0.0)), ["measure_id"])
    fitted = fitted.withColumns(
        {"level": F.col("effect"), "baseline": F.sinh("effect")}
    ).drop("effect")
    for keys in _EFFECT_KEYS:
        level = F.col("level") + F.coalesce("effect", F.lit(0.0))
        fitted = with_effect(fitted, keys).withColumn("level", level).drop("effect")
    estimate = F.when(F.abs("level") < _MAX_LOG_VALUE, F.sinh("level")).otherwise(
        F.col("baseline")
    )
    return fitted.where(F.col("split_name") != "train").select(
        *observations.columns, estimate.alias("estimate"), "baseline"
    )


def imputation_error(imputed: DataFrame) -> DataFrame:
    """Return a single row with the median relative error of the model and the baseline on the test set."""
    errors = (
        F.percentile_approx(F.abs(F.col(name) / F.col("data_value") - 1), 0.5).alias(
            f"{name}_error"
        )
        for name in ("estimate", "baseline")
    )
    is_scorable = (
        (F.col("split_name") == "test")
        & (F.col("data_value") != 0)
        & F.col("estimate").isNotNull()
    )
    return imputed.where(is_scorable).agg(F.count("*").alias("test_rows"), *errors)


def _median_residuals(df: DataFrame, keys: Sequence[str]) -> Lookup:
    """Compute each group's ``effect``: the median residual of its training values relative to ``level``."""
    residual = F.signum("data_value") * F.asinh(
        F.least(F.abs("data_value"), F.lit(_MAX_VALUE))
    ) - F.col("level")
    effects = (
        df.where(F.col("split_name") == "train")
        .groupBy(*keys)
        .agg(F.percentile_approx(residual, 0.5, _MEDIAN_ACCURACY).alias("effect"))
    )
    return Lookup.of(effects, keys)
