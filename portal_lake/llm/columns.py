"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def has_word(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) != ""


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def alias_input_columns(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, plus input columns under numbered aliases to avoid collisions."""
    selected_df = docs.select(
        doc_id(), F.col("text").cast("string"), *extra_cols.values(), "*"
    )
    aliased_df = selected_df.toDF(
        "doc_id", "text", *extra_cols, *_input_column_aliases(docs)
    )
    return aliased_df.drop(
        *(
            alias
            for alias, name in _input_column_aliases(docs).items()
            if name.lower() == "text"
        )
    )


def restore_input_columns(
    rows: DataFrame, docs: DataFrame, **result_cols: Column
) -> DataFrame:
    """Restore the columns of ``docs`` after :func:`alias_input_columns`, adding or replacing ``result_cols`` by name."""
    result_cols = {"text": F.col("text"), **result_cols}
    input_cols = (
        result_cols.get(name.lower(), F.col(alias)).alias(name)
        for alias, name in _input_column_aliases(docs).items()
    )
    input_names = {name.lower() for name in docs.columns}
    return rows.select(
        *input_cols,
        *(
            value.alias(name)
            for name, value in result_cols.items()
            if name not in input_names
        ),
    )


def _input_column_aliases(docs: DataFrame) -> dict[str, str]:
    return {f"given_{index}": name for index, name in enumerate(docs.columns)}
