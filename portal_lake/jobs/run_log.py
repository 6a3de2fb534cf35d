"""Read and write the lake's run log, in the schema used by the reports and plans in ``operators.runs``."""

import time
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.times import utc_literal
from portal_lake.operators.runs import STEPS
from portal_lake.sources.inputs import INPUT_SCHEMAS
from portal_lake.sources.lake import Lake

RUN_LOG_FOLDER = "run_log"

# Maps each failure status to the step at which the dataset failed.
_FAILED_STEPS = {
    "refused": "describe",
    "incomplete": "stage",
    "failed": "publish",
    "name_taken": "register",
}


def run_log(lake: Lake) -> DataFrame:
    """Return the log entries for all finished runs."""
    paths = (
        [lake.folder.pattern(RUN_LOG_FOLDER)]
        if lake.folder.exists(RUN_LOG_FOLDER)
        else []
    )
    return lake.spark.read.schema(INPUT_SCHEMAS["run_log"]).parquet(*paths)


class RunRecorder:
    """Records a run's step timings, which are shared by all its datasets, and logs them per dataset at the end."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._run_id = time.time_ns()
        self._borders = [_utc_now()]

    def end_step(self) -> None:
        self._borders.append(_utc_now())

    def log(self, report: DataFrame) -> None:
        """Append start and end entries for every step reached by each dataset in the ingest ``report``."""
        steps = (
            F.struct(
                F.lit(name).alias("step_name"),
                utc_literal(start).alias("start"),
                utc_literal(end).alias("end"),
            )
            for name, (start, end) in zip(STEPS, pairwise(self._borders), strict=True)
        )
        failed_step_index = F.coalesce(
            *(
                F.when(F.col("status") == status, STEPS.index(step))
                for status, step in _FAILED_STEPS.items()
            ),
            F.lit(len(STEPS)),
        )
        step_outcome = F.when(F.col("place") == failed_step_index, "failed").otherwise(
            "succeeded"
        )
        log_entries = (
            report.select("*", F.posexplode(F.array(*steps)).alias("place", "step"))
            .where(F.col("place") <= failed_step_index)
            .withColumn("outcome", F.explode(F.array(F.lit("started"), step_outcome)))
            .select(
                F.xxhash64(F.lit(self._run_id), *DATASET_KEY, "place", "outcome").alias(
                    "log_id"
                ),
                F.lit(self._run_id).alias("run_id"),
                *DATASET_KEY,
                "step.step_name",
                F.lit(1).alias("attempt"),
                "outcome",
                F.when(_has_outcome("started"), F.col("step.start"))
                .otherwise(F.col("step.end"))
                .alias("logged_at"),
                F.when(_has_outcome("succeeded"), F.col("row_count")).alias(
                    "rows_done"
                ),
                F.when(_has_outcome("failed"), F.col("status")).alias("error_text"),
            )
        )
        log_entries.write.mode("append").parquet(self._lake.folder.uri(RUN_LOG_FOLDER))


def _has_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
