"""Per-group least-squares linear regression using aggregate functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.times import seconds_between
from portal_lake.operators.indicators import SERIES_KEY, observations
from portal_lake.operators.runs import LOG_ORDER, RUN_KEY


def fit_download_times(run_log: DataFrame, max_seconds: int = 3_600) -> DataFrame:
    """Model each portal's download time as ``base_seconds + seconds_per_row * rows``.

    A sample is a staging attempt that succeeded within ``max_seconds`` and logged its row count. The
    coefficients are null if all samples have the same row count.
    """

    def first_log_entry(outcome: str) -> Column:
        return F.min(
            F.when(F.col("outcome") == outcome, F.struct(*LOG_ORDER, "rows_done"))
        ).alias(outcome)

    seconds = seconds_between(F.col("started.logged_at"), F.col("succeeded.logged_at"))
    has_variance = F.min("rows_done") < F.max("rows_done")
    return (
        run_log.where(F.col("step_name") == "stage")
        .groupBy(*RUN_KEY, "attempt")
        .agg(first_log_entry("started"), first_log_entry("succeeded"))
        .select(
            "portal", seconds.cast("double").alias("seconds"), "succeeded.rows_done"
        )
        .where(
            F.col("seconds").between(0, max_seconds) & F.col("rows_done").isNotNull()
        )
        .groupBy("portal")
        .agg(
            F.count("*").alias("samples"),
            F.avg("seconds").alias("mean_seconds"),
            F.when(has_variance, F.regr_intercept("seconds", "rows_done")).alias(
                "base_seconds"
            ),
            F.when(has_variance, F.regr_slope("seconds", "rows_done")).alias(
                "seconds_per_row"
            ),
        )
    )


def forecast(df: DataFrame, min_observations: int = 3) -> DataFrame:
    """Extrapolate each series' linear trend to the year after its last observation."""
    next_year = F.max("report_year") + 1
    trend = F.regr_slope("data_value", "report_year") * (
        next_year - F.avg("report_year")
    )
    return (
        observations(df)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            next_year.alias("forecast_year"),
            (F.avg("data_value") + trend).alias("forecast_value"),
        )
        .where(F.col("observations") >= min_observations)
    )
