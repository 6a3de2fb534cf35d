"""Deduplicate and filter corpus rows by id. Comparing only the ids avoids shuffling most of the text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.llm.columns import restore_input_columns, doc_id, alias_input_columns
from portal_lake.operators.joins import Lookup
from portal_lake.workspace import materialize


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the row with the lexicographically greatest text per id, breaking ties by row hash.

    Only rows with duplicate ids are shuffled for ranking. If there are any, the result is materialized for reuse.
    """
    rows = alias_input_columns(docs).where(F.col("doc_id").isNotNull())
    duplicate_ids = Lookup.of(
        rows.groupBy("doc_id").count().where("count > 1").drop("count"), ["doc_id"]
    )
    if duplicate_ids.rows.isEmpty():
        return restore_input_columns(rows, docs)
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"), "tie")
    )
    duplicates = duplicate_ids.attach(rows, "semi").withColumn(
        "tie", F.xxhash64(F.to_json(F.struct(*rows.drop("text").columns)))
    )
    deduplicated = materialize(
        duplicates.withColumn("rank", rank).where("rank = 1").select(rows.columns)
    )
    return restore_input_columns(
        materialize(duplicate_ids.attach(rows, "anti").unionByName(deduplicated)), docs
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids`` on ``doc_id``, shuffling only if the ids are too large to broadcast."""
    return restore_input_columns(
        Lookup.of(excluded_ids.select(doc_id()), ["doc_id"]).attach(
            alias_input_columns(docs), "anti"
        ),
        docs,
    )
