"""Convert the text columns of one dataset to a given schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from portal_lake.functions.conversion import convert, error_struct, is_missing
from portal_lake.functions.evaluation import evaluate_once


class CastResult(NamedTuple):
    """``typed`` has the rows that converted; ``rejected`` the others, as they came, with their ``faults``."""

    typed: DataFrame
    rejected: DataFrame


def cast_rows(rows: DataFrame, schema: str | StructType) -> CastResult:
    """Select the columns of ``schema`` by name and convert those that are not of their type yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    changing = [
        field for field in schema if rows.schema[field.name].dataType != field.dataType
    ]
    values = {
        field.name: F.col(f"_converted.value_{place}")
        for place, field in enumerate(changing)
    }
    conversions = (
        convert(_source_column(field), field.dataType.simpleString()).alias(
            f"value_{place}"
        )
        for place, field in enumerate(changing)
    )
    converted = rows.withColumn("_converted", evaluate_once(F.struct(*conversions)))

    has_fault = F.lit(False)
    faults = [F.when(F.lit(False), error_struct("bad_value"))]
    for field in changing:
        is_bad = values[field.name].isNull() & ~is_missing(_source_column(field))
        has_fault |= is_bad
        faults.append(
            F.when(
                is_bad,
                error_struct(
                    "bad_value",
                    field.name,
                    field.dataType.simpleString(),
                    _source_column(field),
                ),
            )
        )

    columns = (
        values.get(field.name, _source_column(field)).alias(field.name)
        for field in schema
    )
    return CastResult(
        converted.where(~has_fault).select(*columns),
        converted.where(has_fault)
        .withColumn("faults", F.array_compact(F.array(*faults)))
        .drop("_converted"),
    )


def quote_identifier(name: str) -> str:
    """``name`` as an identifier, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def _source_column(field: StructField) -> Column:
    return F.col(quote_identifier(field.name))
