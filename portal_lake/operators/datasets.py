"""Enrich datasets with the metadata needed for staging, publishing and registration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions import descriptor, naming
from portal_lake.functions.evaluation import built_once, let, evaluate_once
from portal_lake.operators.joins import Lookup


def describe_datasets(datasets: DataFrame, apply_overrides: bool = False) -> DataFrame:
    """Add ``verdict``, ``fields``, catalog metadata, table name and path to rows with ``portal, dataset_id, raw_json``.

    If ``apply_overrides`` is set, the ``type_overrides`` column overrides the types in ``fields``.
    """
    fields = F.col("facts.fields")
    if apply_overrides:
        fields = descriptor.override_types(fields, F.col("type_overrides"))
    return datasets.withColumn("facts", _descriptor_metadata()).select(
        *datasets.columns,
        "facts.verdict",
        fields.alias("fields"),
        "facts.labels.*",
        naming.table_name(),
        naming.table_path(),
    )


def list_datasets(datasets: DataFrame, apply_overrides: bool = False) -> Lookup:
    """Build a metadata lookup keyed by ``dataset_id``, which must be unique because it determines the staging path."""
    return Lookup.of(describe_datasets(datasets, apply_overrides), ["dataset_id"])


def filter_loadable(dataset_lookup: Lookup) -> Lookup:
    """Keep the datasets whose descriptor passed validation."""
    return dataset_lookup.where(F.col("verdict") == "ok")


@built_once
def _descriptor_metadata() -> Column:
    raw_json = F.col("raw_json")

    def build_metadata(columns: Column) -> Column:
        status = descriptor.validate_descriptor(
            raw_json, F.col("portal"), F.col("dataset_id"), columns["field_name"]
        )
        return F.struct(
            status.alias("verdict"),
            descriptor.named_fields(columns).alias("fields"),
            descriptor.catalog_metadata(raw_json).alias("labels"),
        )

    return evaluate_once(let(descriptor.declared_columns(raw_json), build_metadata))
