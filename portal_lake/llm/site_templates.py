"""Extract the main text of web pages by removing DOM subtrees that repeat across pages of the same host."""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.llm.batches import Columns, as_strings, map_texts
from portal_lake.llm.cuts import remaining_ranges, with_cuts
from portal_lake.llm.html_blocks import extract_outline
from portal_lake.operators.joins import Lookup
from portal_lake.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_OUTLINE_SCHEMA = """
    page_id bigint, url string, blocks array<string>,
    subtrees array<struct<digest bigint, start int, stop int, is_prose boolean>>"""


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum count (``pages``) and fraction (``share``) of a host's pages that a template subtree must appear on."""

    pages: int
    share: float

    def is_reached(self, pages: Column, host_pages: Column) -> Column:
        return (pages >= self.pages) & (pages >= self.share * host_pages)


def extract_main_text(
    pages: DataFrame,
    layout: TemplateThreshold = TemplateThreshold(pages=3, share=0.2),
    prose: TemplateThreshold = TemplateThreshold(pages=5, share=0.8),
    markup_hints: bool = True,
) -> DataFrame:
    """Return ``page_id, url, text, template_blocks`` for each ``page_id, url, html`` row; other columns are ignored.

    Subtrees match if they have the same tags and text at the same position in the DOM. Articles may quote each
    other, so plain paragraphs and anything inside the element marked as the article use the ``prose`` threshold;
    everything else uses ``layout``. Duplicate pages count once. ``template_blocks`` is the number of blocks removed.

    Frequency alone misses boilerplate that varies by page, such as ads and reader comments, and the templates of
    hosts with few pages. With ``markup_hints``, these are also removed when tags, roles, class names or high link
    density identify them. The remaining blocks are decoded, whitespace-normalized and joined with two newlines.

    A null or empty page produces empty text. Malformed HTML is parsed best-effort, with no length or depth limit.
    Pages whose URL is null or has no host are excluded from template detection. Every input row produces one output
    row, including duplicates and rows with a null id. Empty input returns no rows.
    """
    markup = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text")
    input_pages = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), markup
    )
    host = F.lower(F.regexp_extract("url", _HOST_PATTERN, 1))
    keys = {
        "row_no": F.monotonically_increasing_id(),
        "host": F.when(host != "", F.xxhash64(host)),
        "content": F.xxhash64("blocks"),
    }
    outlines = materialize(
        map_texts(
            input_pages, partial(_parse_page_outlines, markup_hints), _OUTLINE_SCHEMA
        ).withColumns(keys),
        "zstd",
    )
    annotated = with_cuts(
        outlines,
        _find_template_subtrees(
            outlines.where(F.col("host").isNotNull()), layout, prose
        ),
        "row_no",
    )
    content_ranges = remaining_ranges(F.col("cuts"), F.size("blocks"))
    content_blocks = F.transform(
        content_ranges, lambda part: F.slice("blocks", part.position, part.length)
    )
    removed_count = F.aggregate(
        "cuts", F.lit(0).cast("bigint"), lambda acc, span: acc + span.stop - span.start
    )
    text = F.array_join(F.flatten(content_blocks), "\n\n")
    return annotated.select(
        "page_id", "url", text.alias("text"), removed_count.alias("template_blocks")
    )


def _parse_page_outlines(markup_hints: bool, chunk: pa.RecordBatch) -> Columns:
    outlines = [
        extract_outline(markup, markup_hints) for markup in as_strings(chunk["text"])
    ]
    return {
        "page_id": chunk["page_id"],
        "url": chunk["url"],
        "blocks": [page.blocks for page in outlines],
        "subtrees": [page.subtrees for page in outlines],
    }


def _find_template_subtrees(
    outlines: DataFrame, layout: TemplateThreshold, prose: TemplateThreshold
) -> DataFrame:
    """Return ``row_no, start, stop`` for each subtree that belongs to its host's template."""
    subtrees = outlines.select("row_no", "host", "content", F.inline("subtrees"))
    subtrees = subtrees.withColumn("digest", F.xxhash64("host", "digest"))
    subtree_counts = subtrees.groupBy("digest").agg(
        F.count_distinct("content").alias("pages")
    )
    frequent_subtrees = Lookup.of(
        subtree_counts.where(F.col("pages") >= min(layout.pages, prose.pages)),
        ["digest"],
    )
    host_counts = Lookup.of(
        outlines.groupBy("host").agg(F.count_distinct("content").alias("host_pages")),
        ["host"],
    )
    count_cols = F.col("pages"), F.col("host_pages")
    is_template = F.when(F.col("is_prose"), prose.is_reached(*count_cols)).otherwise(
        layout.is_reached(*count_cols)
    )
    candidates = host_counts.attach(
        frequent_subtrees.attach(subtrees), count_in=subtrees
    )
    return candidates.where(is_template).select("row_no", "start", "stop")
