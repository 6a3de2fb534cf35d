"""Load staged CSV files into typed tables as they land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import STAGE_FOLDER
from portal_lake.jobs.publish import table_targets
from portal_lake.operators.chunks import (
    FILE_NOTE_SCHEMA,
    build_file_chunks,
    get_quarantined_records,
)
from portal_lake.operators.joins import Lookup
from portal_lake.operators.stage import filter_csv_files
from portal_lake.sources.files import read_files
from portal_lake.sources.lake import Lake
from portal_lake.sources.table_writer import (
    DATA_FILE_SCHEMA,
    DEFAULT_LAYOUT,
    TableLayout,
    commit_data_files,
    write_data_files,
)
from portal_lake.sources.versioned import KeyedTable, SnapshotTable
from portal_lake.streaming.job import StreamJob
from portal_lake.workspace import materialize


class StageLoadJob(StreamJob):
    """Appends each new file's valid records to its dataset's table and quarantines the invalid ones.

    The input is a stream of object-store-style file notifications with ``object_key`` and ``size_bytes``.
    Notifications are deduplicated, so each file is loaded once. A micro-batch writes uncommitted data files,
    records them in a manifest, and only then moves them into the tables. A retry completes the same moves.
    """

    name = "stage_load"

    def __init__(
        self, lake: Lake, dataset_lookup: Lookup, layout: TableLayout = DEFAULT_LAYOUT
    ):
        super().__init__(lake)
        self.targets = table_targets(dataset_lookup)
        self.layout = layout
        schema = f"{FILE_NOTE_SCHEMA}, batch_id bigint"
        self.notes = KeyedTable.by_latest(
            lake, f"{self.key}/notes", schema, ["object_key", "row_no"], ["batch_id"]
        )

    def landed_files(self, max_files_per_trigger: int = 100_000) -> DataFrame:
        """Poll the staging folder for new files, for stores without notifications. Files must be written atomically."""
        files_df = (
            self.lake.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(f"{self.lake.folder.pattern(STAGE_FOLDER)}/*/*.csv")
        )
        object_key = F.substring_index("path", "/", -3)
        return files_df.select(
            object_key.alias("object_key"), F.col("length").alias("size_bytes")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_csv_files(stream_df)
            .select("dataset_id", "object_key", "size_bytes")
            .dropDuplicates(["object_key"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        manifest = SnapshotTable(
            self.lake, f"{self.key}/batches/{batch_id}", DATA_FILE_SCHEMA
        )
        # Consume the batch even on a retry; otherwise the stream cannot commit its deduplication state.
        new_files_df = materialize(batch_df)
        if not manifest.exists():
            contents_df = read_files(
                self.lake.folder,
                new_files_df,
                self.targets,
                self.layout.least_input_bytes,
            )
            written_files_df, notes_df = write_data_files(
                self.lake.folder, build_file_chunks(contents_df), self.layout
            )
            self.notes.upsert(
                notes_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            manifest.replace(written_files_df)
        commit_data_files(self.lake.folder, manifest.read())

    def files(self) -> DataFrame:
        """Return each processed file's verdict and its loaded and quarantined record counts."""
        counts = F.sum("sound_rows").alias("rows_loaded"), F.count_if(
            F.col("row_no") > 0
        ).alias("rows_quarantined")
        return (
            self.notes.read()
            .groupBy("object_key", "dataset_id", "verdict")
            .agg(*counts)
        )

    def quarantine(self) -> DataFrame:
        return get_quarantined_records(self.notes.read())
