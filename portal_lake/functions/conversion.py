"""Cast raw portal strings to the five types supported by lake tables.

Spark's casts are too permissive for ingestion (``'2020'`` as a timestamp, ``'y'`` as a boolean, ``'1d'`` as a
number), so each cast is guarded by a regex. Leading and trailing spaces are ignored. Text that is
neither a null marker nor convertible is invalid and is reported as ``bad_value``.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let

STORED_TYPES = ("bigint", "double", "timestamp_ntz", "boolean", "string")

# Values treated as null in non-string columns.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?",
    "boolean": r"(?i:true|false|1|0)",
}


def is_missing(text: Column) -> Column:
    """Check whether ``text`` is null or a null marker."""
    return text.isNull() | F.trim(text).isin(*NULL_MARKERS)


def convert(text: Column, spark_type: str) -> Column:
    """Cast ``text`` to ``spark_type``, returning null if missing or invalid. String columns are left unchanged."""
    if spark_type == "string":
        return text
    if spark_type not in _TYPE_PATTERNS:
        raise ValueError(
            f"cannot store {spark_type}; the stored types are {', '.join(STORED_TYPES)}"
        )
    value = text.try_cast(spark_type)
    is_valid = text.rlike(rf"\A *+{_TYPE_PATTERNS[spark_type]} *+\z")
    if spark_type == "double":
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value)


def is_invalid(text: Column, spark_type: Column) -> Column:
    """Check whether ``text`` is invalid for ``spark_type``, which can vary by row."""
    cast_failed = F.when(spark_type == "string", False)
    for type_name in _TYPE_PATTERNS:
        cast_failed = cast_failed.when(
            spark_type == type_name, convert(text, type_name).isNull()
        )
    return cast_failed & ~is_missing(text)


def wider_type(spark_type: Column, fits_double: Column) -> Column:
    """Widen the type of a column with invalid values: bigint to double if they all fit, otherwise to string."""
    return F.when((spark_type == "bigint") & fits_double, "double").otherwise("string")


def group_by_type(fields: Column) -> Column:
    """Group ``fields`` into a struct with one array per stored type."""

    def filter_by_type(spark_type: str) -> Column:
        return F.filter(fields, lambda field: field["spark_type"] == spark_type).alias(
            spark_type
        )

    return F.struct(*map(filter_by_type, STORED_TYPES))


def convert_record(
    grouped_fields: Column, get_text: Callable[[Column], Column]
) -> Column:
    """Convert one record to ``struct<typed, faults>``, given its fields as grouped by :func:`group_by_type`.

    ``get_text`` returns a field's raw text from the record. ``typed`` holds one array of values per stored type,
    so a single DataFrame can hold rows from tables with different schemas. ``faults`` lists the invalid values.
    """

    def convert_values(spark_type: str) -> Column:
        texts = F.transform(grouped_fields[spark_type], lambda field: get_text(field))
        converted = (
            texts
            if spark_type == "string"
            else F.transform(texts, lambda text: convert(text, spark_type))
        )
        return converted.alias(spark_type)

    def get_null_fields(typed: Column, spark_type: str) -> Column:
        return F.filter(
            grouped_fields[spark_type],
            lambda _, index: typed[spark_type][index].isNull(),
        )

    def attach_errors(typed: Column) -> Column:
        null_fields = F.concat(
            *(get_null_fields(typed, spark_type) for spark_type in _TYPE_PATTERNS)
        )
        errors = F.transform(
            F.filter(null_fields, lambda field: ~is_missing(get_text(field))),
            lambda field: error_struct(
                "bad_value", field["field_name"], field["spark_type"], get_text(field)
            ),
        )
        return F.struct(typed.alias("typed"), errors.alias("faults"))

    return let(F.struct(*map(convert_values, STORED_TYPES)), attach_errors)


def concat_records(typed: Column) -> Column:
    """Merge an array of ``typed`` structs into one, concatenating each type's values in record order."""
    return F.struct(
        *(F.flatten(typed[spark_type]).alias(spark_type) for spark_type in STORED_TYPES)
    )


def error_struct(
    reason: Column | str,
    field_name: Column | str = "",
    spark_type: Column | None = None,
    cell_value: Column | None = None,
) -> Column:
    """Build a struct describing why a row was rejected. Row- and file-level errors have an empty field name."""
    error_fields = {
        "field_name": field_name,
        "reason": reason,
        "spark_type": spark_type,
        "cell_value": cell_value,
    }
    return F.struct(
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in error_fields.items()
        )
    )
