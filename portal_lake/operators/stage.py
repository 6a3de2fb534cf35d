"""Filter, validate and parse staged files.

The staging area has one ``stage/{dataset_id}/`` folder per dataset, containing the descriptor and one
CSV file per page. These operators take files as rows with an ``object_key``, whether the source is a
folder, an archive table or a stream.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.csv_text import csv_header, parse_csv_records
from portal_lake.functions.evaluation import let, evaluate_once
from portal_lake.functions.json_text import parse_json_id
from portal_lake.functions.naming import STAGE_FOLDER
from portal_lake.functions.records import digest, values_at_positions, field_positions
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup, with_group_aggregates
from portal_lake.operators.pages import explode_page_rows

_STAGED_KEY_PATTERN = rf"(?s)\A{STAGE_FOLDER}/([^/]+)/(.*)\z"


def filter_staged_files(files: DataFrame) -> DataFrame:
    """Return files at any depth in a dataset's folder, adding ``dataset_id`` and the relative path as ``file_name``."""
    return files.where(F.col("object_key").rlike(_STAGED_KEY_PATTERN)).withColumns(
        {
            "dataset_id": F.regexp_extract("object_key", _STAGED_KEY_PATTERN, 1),
            "file_name": F.regexp_extract("object_key", _STAGED_KEY_PATTERN, 2),
        }
    )


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the non-empty ``.csv`` files at the top level of a dataset's folder."""
    csv_files = files.where(
        F.col("object_key").endswith(".csv") & (F.col("size_bytes") > 0)
    )
    return filter_staged_files(csv_files).where(~F.col("file_name").contains("/"))


def with_dataset_totals(files: DataFrame) -> DataFrame:
    """Add the dataset's file count and total size to each file."""
    totals = F.count("*").alias("dataset_files"), F.sum("size_bytes").alias(
        "dataset_bytes"
    )
    return with_group_aggregates(files, ["dataset_id"], *totals)


def parse_descriptors(files: DataFrame) -> DataFrame:
    """Parse descriptor files. A file that is not a UTF-8 JSON object is flagged as unreadable and gets null fields."""
    parsed = F.from_json("raw_json", "id string, name string, columns array<string>")
    return (
        files.withColumn(
            "raw_json",
            let(
                _decode_file_text(),
                lambda text: F.when(parse_json_id(text).isNotNull(), text),
            ),
        )
        .withColumn("parsed", parsed)
        .select(
            "dataset_id",
            F.col("raw_json").isNotNull().alias("readable"),
            F.col("parsed.id").alias("descriptor_id"),
            F.col("parsed.name").alias("title"),
            F.array_size("parsed.columns").alias("column_count"),
            "raw_json",
        )
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate files against their dataset's ``fields`` column, adding ``header``, ``declared_found`` and ``verdict``.

    A file is rejected only for invalid UTF-8 or a header with no declared column, never for row-level errors.
    """
    match_count = F.col("declared_found")
    status = (
        F.when(match_count.isNull(), "not_utf8")
        .when(match_count == 0, "no_declared_column")
        .otherwise("accepted")
    )
    return (
        files.withColumn("header", evaluate_once(let(_decode_file_text(), csv_header)))
        .withColumn(
            "declared_found",
            F.array_size(F.array_intersect("fields.field_name", "header")),
        )
        .withColumn("verdict", status)
    )


def file_records() -> Column:
    """Parse a validated file into records of raw field values. A rejected file yields an empty array."""
    return F.when(
        _is_accepted(), parse_csv_records(F.col("file_bytes").cast("string"))
    ).otherwise(F.array())


def explode_stage_rows(validated_files: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record, with ``cells`` aligned to the declared fields by name."""
    return (
        validated_files.withColumn(
            "places", field_positions(F.col("header"), F.col("fields.field_name"))
        )
        .select("*", F.posexplode(file_records()).alias("index", "record"))
        .select(
            "dataset_id",
            "object_key",
            "fields",
            (F.col("index") + 1).alias("row_no"),
            values_at_positions(F.col("record"), F.col("places")).alias("cells"),
            (F.size("record") != F.size("header")).alias("ragged"),
        )
    )


def explode_stage_cells(validated_files: DataFrame) -> DataFrame:
    """Explode accepted files into one row per record and declared field."""
    field_name = F.col("fields")[F.col("place")]["field_name"].alias("field_name")
    return (
        explode_stage_rows(validated_files)
        .select("*", F.posexplode("cells").alias("place", "cell_value"))
        .select(
            "dataset_id", "object_key", "row_no", field_name, "cell_value", "ragged"
        )
    )


def with_file_statistics(files: DataFrame) -> DataFrame:
    """Add each file's ``row_count`` and ``text_chars``, the total number of code points in its data cells."""
    text_chars = F.length(F.array_join(F.flatten("records"), ""))
    return (
        files.withColumn("records", parse_csv_records(_decode_file_text()))
        .withColumns(
            {
                "row_count": F.size("records").cast("bigint"),
                "text_chars": text_chars.cast("bigint"),
            }
        )
        .drop("records", "file_bytes")
    )


def detect_header_drift(validated_files: DataFrame) -> DataFrame:
    """Report missing, extra and reordered fields for each distinct header in a dataset's accepted files."""
    header = F.col("header_names")
    declared = F.col("declared")
    return (
        validated_files.where(_is_accepted())
        .groupBy(
            "dataset_id",
            F.col("header").alias("header_names"),
            F.col("fields.field_name").alias("declared"),
        )
        .agg(F.min("object_key").alias("first_file"), F.count("*").alias("files"))
        .select(
            "dataset_id",
            "first_file",
            header,
            "files",
            F.array_except(declared, header).alias("missing_fields"),
            F.array_except(header, declared).alias("extra_fields"),
            (
                F.array_intersect(header, declared)
                != F.array_intersect(declared, header)
            ).alias("reordered"),
        )
    )


def refresh_diff(datasets: Lookup, files: DataFrame, pages: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows per dataset if downloaded ``pages`` were to replace staged ``files``.

    Datasets have no primary key, so rows are matched on the text of their declared fields, counting duplicates.
    Ragged rows are excluded from both sides.
    """
    schemas = filter_loadable(datasets).select("fields")
    old_rows = explode_stage_rows(
        validate_files(schemas.attach(filter_csv_files(files)))
    )
    new_rows = explode_page_rows(schemas.attach(pages)).withColumn(
        "cells",
        values_at_positions(
            F.col("cells"), field_positions(F.col("names"), F.col("fields.field_name"))
        ),
    )

    def hash_rows(rows: DataFrame, is_new: bool) -> DataFrame:
        row_hash = digest(
            F.transform("cells", lambda cell: F.coalesce(cell, F.lit("")))
        ).alias("content")
        return rows.where(~F.col("ragged")).select(
            "dataset_id", row_hash, F.lit(is_new).alias("is_new")
        )

    # Add a placeholder row (null is_new) per dataset so that empty datasets get zero counts.
    return (
        hash_rows(old_rows, False)
        .unionByName(hash_rows(new_rows, True))
        .unionByName(schemas.rows.select("dataset_id"), allowMissingColumns=True)
        .groupBy("dataset_id", "content")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
        .groupBy("dataset_id")
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.sum(F.least("old", "new")).alias("unchanged_rows"),
        )
        .withColumn("removed_rows", F.col("old_rows") - F.col("unchanged_rows"))
        .withColumn("added_rows", F.col("new_rows") - F.col("unchanged_rows"))
    )


def cleanup_plan(
    files: DataFrame, datasets: DataFrame, retention: timedelta = timedelta(days=30)
) -> DataFrame:
    """Report the size and cleanup action for each staging folder without deleting anything.

    Folders listed in ``datasets`` are marked ``keep``. Others are marked ``delete`` if last modified more than
    ``retention`` before the newest file in the store, and ``wait`` otherwise.
    """
    max_mtime = files.agg(F.max("modified_at")).scalar()
    action = (
        F.when(F.col("is_listed"), "keep")
        .when(F.col("last_modified") < max_mtime - retention, "delete")
        .otherwise("wait")
    )
    return (
        filter_staged_files(files)
        .groupBy("dataset_id")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
        .join(
            datasets.select("dataset_id", F.lit(True).alias("is_listed")),
            "dataset_id",
            "left",
        )
        .withColumn("action", action)
        .drop("is_listed")
    )


def _decode_file_text() -> Column:
    """Decode ``file_bytes`` as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(F.col("file_bytes").cast("string"))


def _is_accepted() -> Column:
    return F.col("verdict") == "accepted"
