"""Continuously apply the row-level change feed."""

from pyspark.sql import DataFrame

from portal_lake.jobs.records import record_table
from portal_lake.operators.records import changes_to_versions
from portal_lake.streaming.job import StreamJob


class ChangeMergeJob(StreamJob):
    """Merges each micro-batch of inserts, updates and deletes into the lake's record table."""

    name = "change_apply"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return changes_to_versions(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        record_table(self.lake).upsert(batch_df)
