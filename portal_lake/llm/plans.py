"""Entry points that apply each corpus operator, with its production settings, to a full table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.llm.exact_dedup import exact_duplicates
from portal_lake.llm.inputs import default_tokenizer_file, read_corpus_table
from portal_lake.llm.licenses import scan_licenses
from portal_lake.llm.line_dedup import remove_similar_lines
from portal_lake.llm.mixing import mix_sources
from portal_lake.llm.packing import pack_documents
from portal_lake.llm.quality_classifier import fit_grade_model
from portal_lake.llm.quality_rules import evaluate_quality
from portal_lake.llm.sentence_spans import remove_repeated_spans
from portal_lake.llm.simhash import simhash_groups
from portal_lake.llm.site_templates import extract_main_text

JUNK, TOXIC, CLEAN = range(3)
# Assumes that keeping a junk or toxic document costs twice as much as dropping a clean one.
MIN_CLEAN_PROBABILITY = 2 / 3

# DuckDB SQL equivalent of exact_copy_groups.
EXACT_COPY_GROUPS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
               sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
        FROM documents)
    SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           row_number() OVER ranked = 1 AS kept, text_sha256
    FROM texts
    WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site template boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "template_blocks")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (junk < toxic < clean) and whether it is likely to be clean."""
    docs = _read_documents(spark, data_dir)
    model = fit_grade_model(
        docs, graded_ratings(read_corpus_table(spark, data_dir, "labels"))
    )
    return model.score(docs, min_grade=CLEAN, min_probability=MIN_CLEAN_PROBABILITY)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest that maps each document piece to its training sequence."""
    return piece_manifest(
        pack_documents(_read_documents(spark, data_dir), default_tokenizer_file())
    )


def without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    return remove_similar_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans, and passages of over 50 words, that occur earlier in the corpus."""
    return remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document grants or mentions."""
    return scan_licenses(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted quality rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(_read_documents(spark, data_dir)).verdicts
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "broken_rules"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling plan for a corpus-sized mixture with near-uniform source weights."""
    mixture = mix_sources(_read_documents(spark, data_dir))
    return mixture.draws.withColumn("exponent", F.lit(mixture.exponent))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return exact_duplicates(_read_documents(spark, data_dir))


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Combine the ``quality`` and ``toxic`` flags into one grade, which is null if a required flag is missing."""
    non_junk_grade = F.when(F.col("toxic") == 1, TOXIC).when(F.col("toxic") == 0, CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, non_junk_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def piece_manifest(pieces: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the location and checksum of each packed piece, plus ``extra_columns``.

    The offset is always 0 because each piece fills its entire sequence.
    """
    checksum = F.crc32("token_ids").alias("ids_crc32")
    offset = F.lit(0).cast("bigint").alias("offset")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "batch_id",
        *extra_columns
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
