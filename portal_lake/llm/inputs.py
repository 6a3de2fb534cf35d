"""Read corpus tables from ``{data_dir}/{name}.parquet`` and locate the default tokenizer."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Raw web pages.
    "pages": "page_id bigint, url string, html string",
    # Binary (0/1) writing quality and toxicity labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting and casting its declared columns because schemas vary between corpus producers."""
    raw_df = spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
    return raw_df.to(StructType.fromDDL(CORPUS_SCHEMAS[name]))


def default_tokenizer_file() -> Path:
    """Return the path to the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json"
        )
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
