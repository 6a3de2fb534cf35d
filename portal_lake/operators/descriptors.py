"""Select, validate and flatten dataset descriptors from the fetch log.

A fetch is *valid* if its response is a JSON object with the requested id. A dataset's *current*
descriptor is its latest valid fetch, so a later failed fetch never replaces it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions import descriptor, naming
from portal_lake.functions.evaluation import evaluate_once
from portal_lake.functions.json_text import json_members
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.times import from_epoch_seconds
from portal_lake.operators.ordering import (
    Ordered,
    lead,
    get_latest_per_key,
    lag,
    preceding_sum,
)

FETCH_ORDER = ("fetched_at", "fetch_id")

_SECONDS_PER_DAY = 86_400


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where(_is_valid_fetch())


def get_latest_descriptors(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch for each dataset that has one."""
    return get_latest_per_key(filter_valid_fetches(fetches), DATASET_KEY, FETCH_ORDER)


def scan_fetches(fetches: DataFrame) -> DataFrame:
    """Return every requested dataset with its current descriptor, if any, and its total and invalid fetch counts."""
    # Match the grouping key order of the latest descriptors to avoid shuffling their JSON again.
    join_keys = list(reversed(DATASET_KEY))
    counts = (
        fetches.select(*DATASET_KEY, "fetch_id", _is_valid_fetch().alias("is_good"))
        .distinct()
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.col("is_good")).alias("bad_fetches"),
        )
    )
    title = descriptor.descriptor_field(F.col("raw_json"), "name").alias("title")
    return counts.join(
        get_latest_descriptors(fetches).hint("merge"), join_keys, "left"
    ).select(
        *DATASET_KEY,
        "fetch_id",
        "fetched_at",
        title,
        "raw_json",
        "fetches",
        "bad_fetches",
    )


def update_cadence(fetches: DataFrame) -> DataFrame:
    """Estimate each dataset's update frequency from the last-updated timestamps in its valid fetches.

    Given at least two distinct timestamps, ``next_expected`` is the latest plus the mean interval. Multiple
    updates between two fetches count as one, so the true interval may be shorter.
    """
    epoch_seconds = descriptor.descriptor_field(
        F.col("raw_json"), "rowsUpdatedAt", "bigint"
    )
    updates = filter_valid_fetches(fetches).select(
        *DATASET_KEY, evaluate_once(epoch_seconds).alias("second")
    )
    updated_at = F.col("second")
    mean_interval = F.try_divide(
        F.max(updated_at) - F.min(updated_at), F.count("*") - 1
    )
    return (
        updates.where(from_epoch_seconds(updated_at).isNotNull())
        .distinct()
        .groupBy(*DATASET_KEY)
        .agg(
            F.count("*").alias("updates_seen"),
            from_epoch_seconds(F.max(updated_at)).alias("last_update"),
            (mean_interval / _SECONDS_PER_DAY).alias("mean_gap_days"),
            from_epoch_seconds(F.max(updated_at) + F.floor(mean_interval)).alias(
                "next_expected"
            ),
        )
    )


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Return each fetch's validation status. The JSON is dropped before deduplication to keep the shuffle small."""
    raw_json = F.col("raw_json")
    status = descriptor.validate_descriptor(
        raw_json, *map(F.col, DATASET_KEY), descriptor.declared_names(raw_json)
    )
    return fetches.select("fetch_id", *DATASET_KEY, status.alias("verdict")).distinct()


def summarize_descriptors(descriptors: DataFrame) -> DataFrame:
    """Replace ``raw_json`` with the dataset's catalog metadata, table name, staging path and table path."""
    return (
        descriptors.withColumn(
            "labels", evaluate_once(descriptor.catalog_metadata(F.col("raw_json")))
        )
        .select(
            "*",
            "labels.*",
            naming.table_name(),
            naming.stage_path(),
            naming.table_path(),
        )
        .drop("labels", "raw_json")
    )


def top_level_fields(descriptors: DataFrame) -> DataFrame:
    """Explode each descriptor into one row per top-level key, with its JSON type and value."""
    return descriptors.select(*DATASET_KEY, F.inline(json_members(F.col("raw_json"))))


def column_types(descriptors: DataFrame) -> DataFrame:
    """Return one row per declared column, with its 1-based ``ordinal``, Spark type and SQL type name."""
    return descriptors.select(
        *DATASET_KEY,
        F.posexplode(descriptor.declared_columns(F.col("raw_json"))).alias(
            "index", "column"
        ),
    ).select(
        *DATASET_KEY,
        (F.col("index") + 1).alias("ordinal"),
        "column.*",
        descriptor.sql_type(F.col("column.spark_type")).alias("sql_type"),
    )


def dataset_schemas(descriptors: DataFrame) -> DataFrame:
    """Return each dataset's ordered field names and types, along with the matching SQL ``CAST`` expressions."""

    def format_cast(field: Column) -> Column:
        name = field["field_name"]
        return F.format_string(
            "CAST(%s AS %s) AS %s", name, descriptor.sql_type(field["spark_type"]), name
        )

    return descriptors.withColumn(
        "fields", descriptor.declared_fields(F.col("raw_json"))
    ).select(
        *DATASET_KEY,
        F.size("fields").alias("column_count"),
        F.col("fields.field_name").alias("field_names"),
        F.col("fields.spark_type").alias("spark_types"),
        F.array_join(F.transform("fields", format_cast), ", ").alias("cast_text"),
    )


def detect_schema_changes(fetches: DataFrame) -> DataFrame:
    """Find the columns added, dropped or retyped between consecutive valid fetches of each dataset."""
    schemas = filter_valid_fetches(fetches).select(
        *DATASET_KEY,
        *FETCH_ORDER,
        descriptor.declared_fields(F.col("raw_json")).alias("fields"),
    )
    with_previous = Ordered.of(
        schemas.distinct(), DATASET_KEY, FETCH_ORDER
    ).with_running(before=lag(F.col("fields")))
    type_pairs = F.map_zip_with(
        _first_type_by_name(F.col("before")),
        _first_type_by_name(F.col("fields")),
        lambda _, old_type, new_type: F.struct(
            old_type.alias("old_type"), new_type.alias("new_type")
        ),
    )
    old_type = F.col("types.old_type")
    new_type = F.col("types.new_type")
    change_kind = (
        F.when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .otherwise("retyped")
    )
    return (
        with_previous.rows.where(F.col("before") != F.col("fields"))
        .select("*", F.explode(type_pairs).alias("field_name", "types"))
        .where(~old_type.eqNullSafe(new_type))
        .select(
            *DATASET_KEY,
            "fetch_id",
            "fetched_at",
            "field_name",
            change_kind.alias("change_kind"),
            "types.*",
        )
    )


def label_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each dataset's catalog metadata.

    Consecutive valid fetches with identical metadata form one numbered version with a validity period.
    """
    snapshots = filter_valid_fetches(fetches).select(
        *DATASET_KEY,
        *FETCH_ORDER,
        descriptor.catalog_metadata(F.col("raw_json")).alias("labels"),
    )
    is_version_end = ~F.col("next.labels").eqNullSafe(F.col("labels"))
    versioned = (
        Ordered.of(snapshots.distinct(), DATASET_KEY, FETCH_ORDER)
        .with_running(next=lead(F.struct("labels", "fetched_at")))
        .with_running(versions_before=preceding_sum(is_version_end.cast("int")))
    )
    version_no = (F.col("versions_before") + 1).cast("int").alias("version_no")
    return (
        versioned.rows.groupBy(*DATASET_KEY, version_no, "labels")
        .agg(
            F.min("fetched_at").alias("valid_from"),
            F.max(F.when(is_version_end, F.col("next.fetched_at"))).alias("valid_to"),
            F.count("*").alias("fetches"),
        )
        .select(
            *DATASET_KEY, "version_no", "labels.*", "valid_from", "valid_to", "fetches"
        )
    )


def _is_valid_fetch() -> Column:
    return descriptor.matches_dataset_id(F.col("raw_json"), F.col("dataset_id"))


def _first_type_by_name(fields: Column) -> Column:
    names = fields["field_name"]
    unique_fields = F.filter(
        fields,
        lambda field, index: F.array_position(names, field["field_name"]) == index + 1,
    )
    return F.map_from_entries(unique_fields)
