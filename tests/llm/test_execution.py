"""Test operator execution: native Spark SQL plans, recovery from task failures, and handling of duplicate IDs."""

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from portal_lake import workspace
from portal_lake.llm.exact_dedup import exact_duplicates
from portal_lake.llm.inputs import default_tokenizer_file
from portal_lake.llm.line_dedup import remove_similar_lines
from portal_lake.llm.mixing import mix_sources
from portal_lake.llm.packing import pack_documents
from portal_lake.llm.quality_rules import filter_documents
from portal_lake.llm.sentence_spans import remove_repeated_spans
from portal_lake.llm.simhash import simhash_groups
from tests.helpers import configured, make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    DOCS_WITH_SOURCE_SCHEMA,
    make_documents_df,
    generate_prose,
)


def packed(docs: DataFrame) -> DataFrame:
    return pack_documents(docs, default_tokenizer_file())


@pytest.mark.parametrize(
    "operator",
    [filter_documents, lambda docs: mix_sources(docs).draws],
    ids=["rules", "mixing"],
)
def test_rules_and_mixing_avoid_python_udfs_and_text_shuffles(
    spark, monkeypatch, capsys, operator
):
    original_store = workspace._store
    monkeypatch.setattr(
        workspace,
        "_store",
        lambda rows, options: rows.explain("formatted")
        or original_store(rows, options),
    )
    docs = workspace.materialize(
        make_df(
            spark,
            DOCS_WITH_SOURCE_SCHEMA,
            [(n, generate_prose(n), f"s{n % 3}") for n in range(9)],
        )
    )
    capsys.readouterr()
    operator(docs).explain("formatted")
    physical_plans = capsys.readouterr().out
    assert "Scan parquet" in physical_plans and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", physical_plans
    )
    assert not re.search(r"Exchange\s*\nInput.*\btext#", physical_plans)


@pytest.mark.parametrize("operator", [packed, exact_duplicates])
def test_row_numbering_operators_are_deterministic_across_task_retries(spark, operator):
    def crash_during_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield batch

    docs = make_documents_df(
        spark, [generate_prose(n % 20) for n in range(90)]
    ).sortWithinPartitions("doc_id")
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert collect_sorted_rows(
            operator(docs.mapInArrow(crash_during_first_attempt, docs.schema))
        ) == collect_sorted_rows(operator(docs))


@pytest.mark.parametrize(
    "operator",
    [remove_similar_lines, remove_repeated_spans, simhash_groups, exact_duplicates],
)
def test_preserves_rows_with_same_id_and_different_text(spark, operator):
    rows = [
        (1, generate_prose(1)),
        (2, f"{generate_prose(2)}\n{generate_prose(1)} More"),
        (2, "short"),
        (2, None),
        (3, generate_prose(2)),
    ]
    assert collect_sorted_rows(
        operator(make_df(spark, DOCS_SCHEMA, rows)).toArrow(), "doc_id"
    ) == [(doc_id,) for doc_id, _ in rows]
