"""Process portal dataset rows, stored as JSON records, and their change feed.

A row's *versions* are its stored record and its changes, ordered by event time (``updated_at``). On a tie,
the stored record sorts first, followed by the changes in ``change_id`` order. Arrival time is ignored.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import evaluate_once
from portal_lake.functions.json_text import json_object
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.records import id_block
from portal_lake.functions.times import utc_literal
from portal_lake.operators.joins import SALT_COLUMN, Lookup, salt_join_inputs
from portal_lake.operators.ordering import Ordered, lead, get_latest_per_key
from portal_lake.settings import ROWS_PER_SALT

ROW_KEY = (*DATASET_KEY, "row_id")
FIELD_KEY = (*DATASET_KEY, "field_name")

VERSION_SCHEMA = """
    portal string, dataset_id string, row_id bigint, updated_at timestamp_ntz, change_id bigint,
    is_deleted boolean, record_json string, was_stored boolean, was_changed boolean"""


def build_record_blocks(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Group each dataset's ``records`` into arrays by row ID range, removing duplicates left by repeated reads.

    Block size is bounded. Shuffling individual rows would scatter a dataset across all tasks, making
    map-side partial aggregation ineffective for downstream per-field aggregates.
    """
    distinct_records = F.collect_set(
        F.when(F.col("row_id").isNotNull(), F.struct("row_id", "record_json"))
    ).alias("records")
    return records.groupBy(id_block("row_id"), *DATASET_KEY, *extra_keys).agg(
        distinct_records
    )


def join_blocks_to_targets(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Join the output of :func:`build_record_blocks` to ``targets`` by dataset, shuffling the JSON only once.

    Salting keeps a small dataset in one task and splits a large one as needed. Duplicate rows share a salt, so they
    are deduplicated within a partition. Every target also gets an empty block to preserve targets with no records.
    """
    rows = _deduplicate_hot_rows(records).unionByName(
        targets.select(*DATASET_KEY), allowMissingColumns=True
    )
    salted_rows, replicated_targets = salt_join_inputs(
        rows, targets, DATASET_KEY, records, id_block("row_id")
    )
    blocks = build_record_blocks(
        salted_rows.repartition(*DATASET_KEY, SALT_COLUMN), SALT_COLUMN
    )
    return blocks.join(
        replicated_targets.hint("merge"), [*DATASET_KEY, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Return the key and ``record_json`` of each distinct record."""
    return build_record_blocks(records).select(*DATASET_KEY, F.inline("records"))


def with_cells(records: DataFrame) -> DataFrame:
    """Replace ``record_json`` with a ``cells`` map of its non-null fields, dropping records that are not JSON objects."""
    cells = F.map_filter(
        json_object(F.col("record_json")), lambda _, cell: cell.isNotNull()
    )
    return (
        records.withColumn("cells", evaluate_once(cells))
        .where(F.col("cells").isNotNull())
        .drop("record_json")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Return the key and parsed ``cells`` of each distinct record that is a JSON object."""
    return with_cells(deduplicate_records(records))


def explode_record_cells(records: DataFrame) -> DataFrame:
    """Deduplicate records and explode them into one row per non-null cell."""
    cells = F.explode(json_object(F.col("record_json"))).alias(
        "field_name", "cell_value"
    )
    return (
        deduplicate_records(records)
        .select(*ROW_KEY, cells)
        .where(F.col("cell_value").isNotNull())
    )


def records_to_versions(records: DataFrame) -> DataFrame:
    """Convert stored records to ``VERSION_SCHEMA``."""
    return _select_versions(
        records.withColumns(
            {"change_id": F.lit(None).cast("bigint"), "is_deleted": F.lit(False)}
        )
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert change events to ``VERSION_SCHEMA``."""
    return _select_versions(
        changes.withColumn(
            "record_json", F.when(~F.col("is_deleted"), F.col("record_json"))
        )
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each row. Deletes are kept as tombstones so older updates cannot restore the row."""
    version = F.struct("updated_at", "change_id", "is_deleted", "record_json")
    return (
        versions.groupBy(*reversed(ROW_KEY))
        .agg(
            F.max_by(version, F.struct("updated_at", "change_id")).alias("last"),
            F.bool_or("was_stored").alias("was_stored"),
            F.bool_or("was_changed").alias("was_changed"),
        )
        .select(*ROW_KEY, "last.*", "was_stored", "was_changed")
    )


def filter_active_rows(merged: DataFrame) -> DataFrame:
    """Return the merged rows that are not deleted. ``change_id`` is null if the stored record is still current."""
    return merged.where(~F.col("is_deleted")).select(
        *ROW_KEY, "updated_at", "change_id", "record_json"
    )


def change_outcomes(merged: DataFrame) -> DataFrame:
    """Classify each row that has a change event as ``kept``, ``deleted``, ``updated`` or ``inserted``."""
    outcome = (
        F.when(F.col("change_id").isNull(), "kept")
        .when(F.col("is_deleted"), "deleted")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.where("was_changed").select(
        *ROW_KEY, outcome.alias("outcome"), "updated_at", "record_json"
    )


def snapshot_as_of(
    records: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the rows active at ``as_of``. The time filter is pushed down to the scans."""
    versions = records_to_versions(records).unionByName(changes_to_versions(changes))
    return filter_active_rows(
        merge_versions(versions.where(F.col("updated_at") <= utc_literal(as_of)))
    )


def build_version_history(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each version is valid until the row's next update or delete."""
    version_key = [*ROW_KEY, "updated_at"]
    versions = records_to_versions(records).unionByName(changes_to_versions(changes))
    # Sort only the timestamps of changed rows; the full records are shuffled once.
    stored_times = records.groupBy(*ROW_KEY).agg(
        F.max("updated_at").alias("updated_at")
    )
    changed_row_times = stored_times.join(
        changes.select(*ROW_KEY).distinct(), list(ROW_KEY), "semi"
    )
    version_times = changed_row_times.unionByName(
        changes.select(*version_key)
    ).distinct()
    end_times = (
        Ordered.of(version_times, ROW_KEY, ["updated_at"])
        .with_running(valid_to=lead(F.col("updated_at")))
        .rows
    )
    return (
        get_latest_per_key(
            versions.drop("was_stored", "was_changed"), version_key, ["change_id"]
        )
        .where(~F.col("is_deleted"))
        .join(end_times, version_key, "left")
        .select(
            *ROW_KEY,
            F.col("updated_at").alias("valid_from"),
            "valid_to",
            "change_id",
            "record_json",
        )
    )


def _deduplicate_hot_rows(records: DataFrame) -> DataFrame:
    """Deduplicate rows whose key is too frequent for one task. Only keys are shuffled to detect them."""
    is_hot_key = F.col("count") > ROWS_PER_SALT.of(records.sparkSession)
    hot_keys = Lookup.of(records.groupBy(*ROW_KEY).count().where(is_hot_key), ROW_KEY)
    if hot_keys.rows.isEmpty():
        return records
    return hot_keys.attach(records, "anti").unionByName(
        hot_keys.attach(records, "semi").distinct()
    )


def _select_versions(rows: DataFrame) -> DataFrame:
    return rows.select(
        *ROW_KEY,
        "updated_at",
        "change_id",
        "is_deleted",
        "record_json",
        F.col("change_id").isNull().alias("was_stored"),
        F.col("change_id").isNotNull().alias("was_changed"),
    )
