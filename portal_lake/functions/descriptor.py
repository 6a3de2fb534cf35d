"""Extract metadata and schemas from a descriptor, the JSON document in which a portal describes a dataset.

A malformed field is parsed as null without affecting other fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from portal_lake.functions.conversion import STORED_TYPES, convert
from portal_lake.functions.evaluation import let
from portal_lake.functions.json_text import parse_json_id
from portal_lake.functions.naming import is_path_segment
from portal_lake.functions.times import from_epoch_seconds

UNKNOWN_LICENSE = "Unknown"

# SQL type name for each stored type.
SQL_TYPES = {
    "bigint": "INTEGER",
    "double": "FLOAT",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "boolean": "BOOLEAN",
}

_METADATA_SCHEMA = "name string, description string, license struct<name:string>, publicationDate bigint"
_SAMPLE_SCHEMA = "struct<item: string>"
_COLUMN_SCHEMA = "struct<fieldName: string, dataTypeName: string, cachedContents: struct<top: array<{sample}>>>"


def descriptor_field(raw_json: Column, key: str, data_type: str = "string") -> Column:
    """Extract a top-level field, returning null if it is missing or not of ``data_type``."""
    return F.from_json(raw_json, f"`{key}` {data_type}")[key]


def matches_dataset_id(raw_json: Column, dataset_id: Column) -> Column:
    """Check whether a response is a JSON object with the requested dataset id."""
    return parse_json_id(raw_json)["id"].eqNullSafe(dataset_id)


def catalog_metadata(raw_json: Column) -> Column:
    """Extract a dataset's catalog metadata as ``struct<title, description, license_name, pub_date>``."""
    return let(
        F.from_json(raw_json, _METADATA_SCHEMA),
        lambda parsed: F.struct(
            parsed["name"].alias("title"),
            parsed["description"].alias("description"),
            F.coalesce(parsed["license"]["name"], F.lit(UNKNOWN_LICENSE)).alias(
                "license_name"
            ),
            from_epoch_seconds(parsed["publicationDate"]).alias("pub_date"),
        ),
    )


def declared_columns(raw_json: Column) -> Column:
    """Return ``field_name, source_type, sample_size, spark_type`` for each column entry, in order."""
    return F.transform(
        _parse_column_entries(raw_json),
        lambda column: F.struct(
            column["fieldName"].alias("field_name"),
            column["dataTypeName"].alias("source_type"),
            F.array_size(column["cachedContents"]["top"]).alias("sample_size"),
            _infer_stored_type(column).alias("spark_type"),
        ),
    )


def declared_fields(raw_json: Column) -> Column:
    """Return the dataset's schema: ``field_name, spark_type`` for each named column, in order."""
    return named_fields(declared_columns(raw_json))


def named_fields(columns: Column) -> Column:
    """Return the same schema as :func:`declared_fields` from an existing :func:`declared_columns` result."""
    named_columns = F.filter(columns, lambda column: column["field_name"].isNotNull())
    return F.transform(
        named_columns,
        lambda column: _field_struct(column["field_name"], column["spark_type"]),
    )


def declared_names(raw_json: Column) -> Column:
    """Return the declared column names in order, with null for unnamed entries."""
    return _parse_column_entries(raw_json)["fieldName"]


def sql_type(spark_type: Column) -> Column:
    """Map a stored type to its SQL type name."""
    return F.create_map(*(F.lit(name) for pair in SQL_TYPES.items() for name in pair))[
        spark_type
    ]


def override_types(fields: Column, overrides: Column) -> Column:
    """Apply type overrides to ``fields``, ignoring unsupported types. A field's last override takes precedence."""

    def apply_override(field: Column) -> Column:
        matches = F.filter(
            overrides,
            lambda entry: (entry["field_name"] == field["field_name"])
            & entry["spark_type"].isin(*STORED_TYPES),
        )
        override_type = F.try_element_at(matches, F.lit(-1))["spark_type"]
        return _field_struct(
            field["field_name"], F.coalesce(override_type, field["spark_type"])
        )

    return F.transform(fields, apply_override)


def validate_descriptor(
    raw_json: Column, portal: Column, dataset_id: Column, field_names: Column
) -> Column:
    """Return ``'ok'`` if the dataset can be loaded safely from this descriptor, else the first validation error.

    ``field_names`` is the result of :func:`declared_names` for the descriptor.
    """

    def validate_names(names: Column) -> Column:
        normalized_names = F.transform(
            F.filter(names, lambda name: name != ""), lambda name: F.lower(name)
        )
        return (
            F.when(F.size(names) == 0, "no_columns")
            .when(
                F.size(F.array_distinct(normalized_names)) < F.size(names), "bad_field"
            )
            .otherwise("ok")
        )

    return let(
        parse_json_id(raw_json),
        lambda parsed: F.when(parsed.isNull(), "not_json")
        .when(~parsed["id"].eqNullSafe(dataset_id), "wrong_id")
        .when(
            ~dataset_id.rlike(r"\A[a-z0-9-]+\z") | ~is_path_segment(portal),
            "unsafe_name",
        )
        .otherwise(let(field_names, validate_names)),
    )


def _parse_column_entries(raw_json: Column) -> Column:
    """Parse ``columns`` with a per-element fallback, since one malformed element makes Spark drop the whole array."""

    def with_parsed_samples(column: Column) -> Column:
        samples = F.transform(
            column["cachedContents"]["top"],
            lambda text: F.from_json(text, _SAMPLE_SCHEMA),
        )
        return column.withField("cachedContents", F.struct(samples.alias("top")))

    fallback = F.transform(
        descriptor_field(raw_json, "columns", "array<string>"),
        lambda text: let(
            F.from_json(text, _COLUMN_SCHEMA.format(sample="string")),
            with_parsed_samples,
        ),
    )
    schema = f"columns array<{_COLUMN_SCHEMA.format(sample=_SAMPLE_SCHEMA)}>, odd_text string"
    fast_path = F.from_json(raw_json, schema, {"columnNameOfCorruptRecord": "odd_text"})
    entries = let(
        fast_path,
        lambda parsed: F.when(parsed["odd_text"].isNull(), parsed["columns"]).otherwise(
            fallback
        ),
    )
    return F.coalesce(entries, F.array())


def _infer_stored_type(column: Column) -> Column:
    """Infer the stored type. A number column is bigint if the portal's sampled frequent values are all integers."""
    source_type = column["dataTypeName"]
    all_integers = F.forall(
        column["cachedContents"]["top"],
        lambda entry: convert(entry["item"], "bigint").isNotNull(),
    )
    return (
        F.when(
            source_type == "number", F.when(all_integers, "bigint").otherwise("double")
        )
        .when(source_type == "date", "timestamp_ntz")
        .when(source_type == "boolean", "boolean")
        .otherwise("string")
    )


def _field_struct(name: Column, spark_type: Column) -> Column:
    return F.struct(name.alias("field_name"), spark_type.alias("spark_type"))
