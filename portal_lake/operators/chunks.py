"""Validate and convert rows from multiple datasets with different schemas in a single DataFrame.

A *chunk* is a batch of rows for one table: its ``table_path`` and ``table_spec``, the ``typed`` values of
the valid rows, and ``notes`` describing rejected data. The table writer turns chunks into data files.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.conversion import (
    concat_records,
    convert_record,
    error_struct,
    group_by_type,
)
from portal_lake.functions.evaluation import built_once, let
from portal_lake.functions.json_text import json_object
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.records import position
from portal_lake.operators.stage import validate_files, file_records

FILE_NOTE_SCHEMA = """
    dataset_id string, object_key string, verdict string, header array<string>, sound_rows int,
    row_no int, record array<string>,
    faults array<struct<field_name: string, reason: string, spark_type: string, cell_value: string>>"""


def build_file_chunks(files: DataFrame) -> DataFrame:
    """Build one chunk per CSV file using its dataset's ``fields``. Notes follow ``FILE_NOTE_SCHEMA``.

    Emits one note per invalid record, plus a file-level note (row 0) with the valid row count in ``sound_rows``.
    """
    return validate_files(files).select("table_path", "table_spec", _build_file_chunk())


def build_block_chunks(blocks: DataFrame) -> DataFrame:
    """Build one chunk per block of JSON records using its dataset's ``fields``. Notes hold the invalid records.

    A field with a ``constant`` takes that value in every row. Any other unnamed field is null.
    """
    if "constant" not in blocks.schema["fields"].dataType.elementType.names:
        null_string = F.lit(None).cast("string")
        blocks = blocks.withColumn(
            "fields",
            F.transform(
                "fields", lambda field: field.withField("constant", null_string)
            ),
        )
    return blocks.select("table_path", "table_spec", _build_block_chunk())


def get_quarantined_records(file_notes: DataFrame) -> DataFrame:
    """Return each invalid record in full with its header, and each rejected file as row 0."""
    return file_notes.where(F.size("faults") > 0).drop("verdict", "sound_rows")


@built_once
def _build_file_chunk() -> Column:
    header, status = F.col("header"), F.col("verdict")

    def parse_record(record: Column, index: Column, grouped_fields: Column) -> Column:
        def build_result(row: Column) -> Column:
            errors = F.when(
                F.size(record) != F.size(header), F.array(error_struct("ragged"))
            ).otherwise(row["faults"])
            return _named_struct(
                row_no=index + 1, record=record, faults=errors, typed=row["typed"]
            )

        return let(
            convert_record(grouped_fields, lambda field: F.get(record, field["place"])),
            build_result,
        )

    def build_note(
        valid_count: Column, row_no: Column, record: Column, errors: Column
    ) -> Column:
        file_columns = {
            name: F.col(name)
            for name in ("dataset_id", "object_key", "verdict", "header")
        }
        return _named_struct(
            **file_columns,
            sound_rows=valid_count,
            row_no=row_no,
            record=record,
            faults=errors
        )

    def build_notes(valid_count: Column, invalid_rows: Column) -> Column:
        file_errors = F.when(status == "accepted", F.array()).otherwise(
            F.array(error_struct(status))
        )
        file_notes = F.array(
            build_note(valid_count, F.lit(0), F.lit(None), file_errors)
        )
        record_notes = F.transform(
            invalid_rows,
            lambda row: build_note(
                F.lit(None), row["row_no"], row["record"], row["faults"]
            ),
        )
        return F.when(
            F.col("file_bytes").isNotNull(), F.concat(file_notes, record_notes)
        )

    indexed_fields = F.transform(
        "fields",
        lambda field: field.withField("place", position(header, field["field_name"])),
    )
    return _build_chunk(indexed_fields, file_records(), parse_record, build_notes)


@built_once
def _build_block_chunk() -> Column:
    def parse_record(record: Column, _: Column, grouped_fields: Column) -> Column:
        def convert_cells(cells: Column) -> Column:
            def get_raw_value(field: Column) -> Column:
                return F.coalesce(cells[field["field_name"]], field["constant"])

            return F.when(
                cells.isNotNull(), convert_record(grouped_fields, get_raw_value)
            )

        def build_result(row: Column) -> Column:
            errors = F.coalesce(row["faults"], F.array(error_struct("not_json")))
            return _named_struct(record=record, faults=errors, typed=row["typed"])

        return let(let(json_object(record["record_json"]), convert_cells), build_result)

    def build_note(row: Column) -> Column:
        record = {name: row["record"][name] for name in ("row_id", "record_json")}
        return _named_struct(
            **{name: F.col(name) for name in DATASET_KEY},
            **record,
            faults=row["faults"]
        )

    return _build_chunk(
        F.col("fields"),
        F.col("records"),
        parse_record,
        lambda _, invalid_rows: F.transform(invalid_rows, build_note),
    )


def _build_chunk(
    fields: Column,
    records: Column,
    parse_record: Callable[[Column, Column, Column], Column],
    build_notes: Callable[[Column, Column], Column],
) -> Column:
    """Build the ``typed`` and ``notes`` columns for an array of records.

    ``parse_record(record, index, grouped_fields)`` returns a struct with the record's ``faults`` and ``typed``
    values. ``build_notes(valid_count, invalid_rows)`` receives the number of valid records and the structs
    of the invalid ones.
    """

    def parse_records(grouped_fields: Column) -> Column:
        return F.transform(
            records, lambda record, index: parse_record(record, index, grouped_fields)
        )

    def split_by_validity(results: Column) -> Column:
        valid_rows = F.filter(results, lambda result: F.size(result["faults"]) == 0)
        invalid_rows = F.filter(results, lambda result: F.size(result["faults"]) > 0)
        return _named_struct(
            typed=let(valid_rows["typed"], concat_records),
            notes=build_notes(F.size(valid_rows), invalid_rows),
        )

    results = let(let(fields, group_by_type), parse_records)
    return F.inline(F.array(let(results, split_by_validity)))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
