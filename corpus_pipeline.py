"""Build training sequences from raw documents: filter, deduplicate lines and documents, mix and pack.

Each stage takes a Spark session, the previous stage's output, and the input table directory. All stages but the
last preserve their input columns, regardless of column names. See each stage's operator for how it handles null or
empty text, text of any length, ties and empty tables. The near-deduplication and mixing stages select by
``doc_id``: they keep one row per id and drop rows with a null id.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.llm.columns import restore_input_columns, has_word, alias_input_columns
from portal_lake.llm.inputs import default_tokenizer_file, read_corpus_table
from portal_lake.llm.line_dedup import remove_similar_lines
from portal_lake.llm.mixing import MixingGoal, sample_documents
from portal_lake.llm.packing import pack_documents
from portal_lake.llm.plans import piece_manifest
from portal_lake.llm.quality_rules import filter_documents
from portal_lake.llm.selection import deduplicate_by_id, exclude_ids
from portal_lake.llm.simhash import simhash_groups
from portal_lake.session import build_session
from portal_lake.sources.lake import Lake
from portal_lake.sources.table_writer import write_table
from portal_lake.workspace import new_output_location, scratch_scope

# Earlier stages have removed duplicates, so balance the sources by downsampling the large ones.
# Drop only as much as the weights require, and at most 20%.
MIXING_GOAL = MixingGoal(budget=1.0, max_epochs=1.0, min_budget=0.8)

logger = logging.getLogger(__name__)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules."""
    return filter_documents(docs)


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents with no words left, and recompute ``n_chars`` if present."""
    cleaned_df = remove_similar_lines(alias_input_columns(docs)).where(
        has_word(F.col("text"))
    )
    recomputed_columns = (
        {"n_chars": F.length("text").cast("bigint")}
        if "n_chars" in docs.columns
        else {}
    )
    return restore_input_columns(cleaned_df, docs, **recomputed_columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, simhash_groups(docs, shingle_words=3, max_distance=2).where("NOT kept")
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement according to the source mixture."""
    return sample_documents(docs, MIXING_GOAL)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ids and their provenance."""
    return piece_manifest(pack_documents(docs, default_tokenizer_file()), "token_ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_similar_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table. Each stage writes Parquet output that the next stage reads.

    Each stage has its own subdirectory of ``output_dir``, which defaults to a new directory in
    ``spark.checkpoint.dir``. Rerun with the same directory to resume after the last completed stage.
    """
    output_lake = Lake(spark, output_dir or new_output_location(spark, "corpus"))
    output_lake.recover()
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output_lake.folder.data_files(name):
            logger.info("Writing %s", output_lake.folder.uri(name))
            with scratch_scope(spark):
                write_table(output_lake, stage(spark, docs, sf_dir), name)
        docs = output_lake.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    logger.info(
        "Packed %d sequences",
        run(build_session(), args.data_dir, args.output_dir).count(),
    )


if __name__ == "__main__":
    main()
