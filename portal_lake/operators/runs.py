"""Query the run log to report on loads, plan refreshes and find where incomplete runs should resume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions import naming
from portal_lake.functions.descriptor import UNKNOWN_LICENSE, descriptor_field
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.times import from_epoch_seconds, milliseconds_between
from portal_lake.operators.joins import salted_join
from portal_lake.operators.ordering import Ordered, get_latest_per_key, preceding_max

STEPS = ("describe", "stage", "publish", "register")
RUN_KEY = (*DATASET_KEY, "run_id")
LOG_ORDER = ("logged_at", "log_id")


def filter_successful_loads(run_log: DataFrame) -> DataFrame:
    """Return the log entries for successful ``publish`` steps."""
    return run_log.where(_is_step_successful("publish"))


def ingest_report(run_log: DataFrame, summaries: DataFrame) -> DataFrame:
    """Report the metadata, paths, load count and latest row count of every published dataset."""
    last_load = F.max_by(F.struct("logged_at", "rows_done"), F.struct(*LOG_ORDER))
    return (
        filter_successful_loads(run_log)
        .select(*DATASET_KEY, *LOG_ORDER, "rows_done")
        .distinct()
        .groupBy(*DATASET_KEY)
        .agg(F.count("*").alias("loads"), last_load.alias("last"))
        .join(summaries, list(DATASET_KEY), "left")
        .select(
            *DATASET_KEY,
            F.coalesce("license_name", F.lit(UNKNOWN_LICENSE)).alias("license_name"),
            naming.stage_path(),
            naming.table_name(),
            F.col("title").alias("table_description"),
            naming.table_path(),
            "loads",
            F.col("last.logged_at").alias("published_at"),
            F.col("last.rows_done").alias("row_count"),
        )
    )


def refresh_plan(descriptors: DataFrame, run_log: DataFrame) -> DataFrame:
    """Assign each dataset a refresh action: ``new``, ``reload`` or ``skip``.

    Rows may change during a download, so the portal's last-modified time is compared with the
    start time of the latest completed run.
    """
    last_ingests = (
        run_log.groupBy(*RUN_KEY)
        .agg(
            F.min("logged_at").alias("started_at"),
            F.bool_or(_is_step_successful("register")).alias("is_finished"),
        )
        .where("is_finished")
        .groupBy(*DATASET_KEY)
        .agg(F.max("started_at").alias("last_ingest"))
    )
    updated_at = from_epoch_seconds(
        descriptor_field(F.col("raw_json"), "rowsUpdatedAt", "bigint")
    )
    action = (
        F.when(F.col("last_ingest").isNull(), "new")
        .when(F.col("rows_updated_at") <= F.col("last_ingest"), "skip")
        .otherwise("reload")
    )
    return (
        descriptors.select(*DATASET_KEY, updated_at.alias("rows_updated_at"))
        .join(last_ingests, list(DATASET_KEY), "left")
        .withColumn("action", action)
    )


def restart_plan(run_log: DataFrame) -> DataFrame:
    """Return the first incomplete step for each dataset whose latest run did not finish."""
    is_failure = F.col("outcome") == "failed"
    steps = (
        run_log.drop("attempt", "rows_done")
        .distinct()
        .groupBy(*RUN_KEY, "step_name")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.struct(
                F.bool_or(F.col("outcome") == "succeeded").alias("is_done"),
                F.count_if(is_failure).alias("failures"),
                F.max_by("error_text", F.when(is_failure, F.struct(*LOG_ORDER))).alias(
                    "last_error"
                ),
            ).alias("state"),
        )
    )
    states = (
        F.struct(
            F.lit(step).alias("step"),
            F.max(F.when(F.col("step_name") == step, F.col("state"))).alias("state"),
        )
        for step in STEPS
    )
    first_incomplete_step = F.get(
        F.filter(
            F.array(*states), lambda step: ~step["state"]["is_done"].eqNullSafe(True)
        ),
        0,
    )
    runs = steps.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("started_at"), first_incomplete_step.alias("resume")
    )
    step = F.col("resume.step")
    state = F.col("resume.state")
    return (
        get_latest_per_key(runs, DATASET_KEY, ["started_at", "run_id"])
        .where(step.isNotNull())
        .select(
            *RUN_KEY,
            step.alias("resume_step"),
            F.coalesce(state["failures"], F.lit(0)).alias("failures"),
            state["last_error"].alias("last_error"),
            ((step == "publish") & state.isNotNull()).alias("table_at_risk"),
        )
    )


def find_overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Find runs that started during an earlier run of the same dataset and therefore shared its staging folder.

    Each is reported once, against the earlier run that ended last, so the output has at most one row per run.
    """
    time_bounds = F.min("logged_at").alias("started_at"), F.max("logged_at").alias(
        "ended_at"
    )
    runs = Ordered.of(
        run_log.groupBy(*RUN_KEY).agg(*time_bounds),
        DATASET_KEY,
        ["started_at", "run_id"],
    )
    overlap_ms = milliseconds_between(
        F.col("started_at"), F.least("ended_at", "earlier.ended_at")
    ).alias("overlap_ms")
    return (
        runs.with_running(earlier=preceding_max(F.struct("ended_at", "run_id")))
        .rows.where(F.col("started_at") < F.col("earlier.ended_at"))
        .select(
            *RUN_KEY,
            "started_at",
            "ended_at",
            F.col("earlier.run_id").alias("earlier_run_id"),
            overlap_ms,
        )
    )


def step_reliability(run_log: DataFrame) -> DataFrame:
    """Count total, succeeded, failed, unfinished and retried runs per portal and step."""
    is_done = F.col("is_done")
    has_failed = F.col("has_failed")
    return (
        run_log.groupBy(*RUN_KEY, "step_name")
        .agg(
            F.bool_or(F.col("outcome") == "succeeded").alias("is_done"),
            F.bool_or(F.col("outcome") == "failed").alias("has_failed"),
            F.max("attempt").alias("attempts"),
        )
        .groupBy("portal", "step_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_done).alias("succeeded"),
            F.count_if(~is_done & has_failed).alias("failed"),
            F.count_if(~is_done & ~has_failed).alias("unfinished"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
        )
    )


def failure_causes(run_log: DataFrame) -> DataFrame:
    """Count failed and recovered runs per portal, step and ``cause``, with first and last seen times.

    A cause is the first line of an error message with quoted strings and numbers masked. A run has recovered if
    the step later succeeded, so a cause with a low recovery rate is not worth retrying.
    """
    first_line = F.trim(F.substring_index(F.coalesce("error_text", F.lit("")), "\n", 1))
    cause = F.regexp_replace(
        F.regexp_replace(first_line, '"[^"]*"', '"?"'), "[0-9]+", "#"
    ).alias("cause")
    step_key = [*RUN_KEY, "step_name"]
    time = F.col("logged_at")
    failures = run_log.where(F.col("outcome") == "failed").groupBy(*step_key, cause)
    successes = (
        run_log.where(F.col("outcome") == "succeeded")
        .groupBy(*step_key)
        .agg(F.max(time).alias("succeeded_at"))
    )
    return (
        salted_join(
            failures.agg(F.min(time).alias("first"), F.max(time).alias("last")),
            successes,
            step_key,
            "left",
        )
        .groupBy("portal", "step_name", "cause")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("succeeded_at") >= F.col("last")).alias("recovered"),
            F.count_distinct("dataset_id").alias("datasets"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _is_step_successful(step: str) -> Column:
    return (F.col("step_name") == step) & (F.col("outcome") == "succeeded")
