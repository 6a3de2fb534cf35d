"""Monitor the steps of ingestion runs from a stream of log events."""

from datetime import datetime, timedelta
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.times import milliseconds_between, utc_literal
from portal_lake.operators.runs import LOG_ORDER, RUN_KEY
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import KeyedTable
from portal_lake.streaming.job import StreamJob

_ATTEMPT_KEY = (*RUN_KEY, "step_name", "attempt")
_ATTEMPT_SCHEMA = """
    portal string, dataset_id string, run_id bigint, step_name string, attempt int, started_at timestamp_ntz,
    end struct<logged_at: timestamp_ntz, log_id: bigint, outcome: string>"""


class StepMonitorJob(StreamJob):
    """Matches each step attempt's earliest start event to its first end event within ``timeout``.

    A late-arriving start can change which end event matches, so end events are kept in the streaming state.
    State is keyed by attempt and a time window slightly longer than ``timeout``. Each entry holds the window's
    earliest start and the candidate end events. A micro-batch updates only the entries for its own events.
    """

    name = "step_monitor"

    def __init__(self, lake: Lake, timeout: timedelta = timedelta(hours=1)):
        super().__init__(lake)
        self.patience = timeout
        self.table = KeyedTable(
            lake,
            f"{self.key}/attempts",
            _ATTEMPT_SCHEMA,
            _ATTEMPT_KEY,
            _get_earliest_pairs,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_start = F.col("outcome") == "started"
        event_time = F.col("logged_at")
        epoch_seconds = (event_time - utc_literal(datetime(1970, 1, 1))).cast("bigint")
        event_window = F.floor(epoch_seconds / ceil(self.patience.total_seconds() + 1))
        windows = F.when(is_start, F.array(event_window)).otherwise(
            F.array(event_window - 1, event_window)
        )
        return (
            stream_df.where(F.col("outcome").isin("started", "succeeded", "failed"))
            .withColumn("period", F.explode(windows))
            .groupBy(*_ATTEMPT_KEY, "period")
            .agg(
                F.min(F.when(is_start, event_time)).alias("started_at"),
                F.collect_set(F.when(~is_start, F.struct(*LOG_ORDER, "outcome"))).alias(
                    "ends"
                ),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = F.col("started_at")
        ends_within_timeout = F.filter(
            "ends",
            lambda end: end["logged_at"].between(
                started_at, started_at + self.patience
            ),
        )
        self.table.upsert(
            batch_df.where(started_at.isNotNull()).withColumn(
                "end", F.array_min(ends_within_timeout)
            )
        )

    def attempts(self) -> DataFrame:
        """Return each started attempt's ``outcome`` and ``elapsed_ms``. Attempts with no matching end are ``stalled``."""
        return self.table.read().select(
            *_ATTEMPT_KEY,
            "started_at",
            F.coalesce("end.outcome", F.lit("stalled")).alias("outcome"),
            milliseconds_between(F.col("started_at"), F.col("end.logged_at")).alias(
                "elapsed_ms"
            ),
        )


def _get_earliest_pairs(pairs: DataFrame) -> DataFrame:
    earliest_pair = F.min(
        F.struct("started_at", F.col("end").isNull().alias("is_open"), "end")
    )
    return (
        pairs.groupBy(*_ATTEMPT_KEY)
        .agg(earliest_pair.alias("pair"))
        .select(*_ATTEMPT_KEY, "pair.started_at", "pair.end")
    )
