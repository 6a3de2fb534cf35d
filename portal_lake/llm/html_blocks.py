"""Extract the text blocks and subtrees of an HTML page."""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import groupby

from portal_lake.llm.html_hints import MarkupHints
from portal_lake.llm.html_tree import Page, collapse_whitespace


@dataclass(frozen=True)
class Outline:
    """``blocks`` holds the text of each block, or None if markup hints exclude it from the article.

    ``subtrees`` holds ``(hash, start_block, stop_block, is_prose)`` for each block element that contains text.
    """

    blocks: list[str | None]
    subtrees: list[tuple[int, int, int, bool]]


def extract_outline(markup: str, markup_hints: bool = True) -> Outline:
    page = Page(markup)
    hints = MarkupHints(page)

    blocks, block_starts = [], []
    for _, block_runs in groupby(page.runs, key=lambda run: run.block_no):
        runs = list(block_runs)
        if not all(run.text.isspace() for run in runs):
            blocks.append(
                hints.article_text(runs) if markup_hints else collapse_whitespace(runs)
            )
            block_starts.append(runs[0].number)

    subtrees = []
    for element in page.elements[1:]:
        start = bisect_left(block_starts, element.start)
        stop = bisect_left(block_starts, element.stop)
        if element.is_block and start < stop:
            digest = int.from_bytes(element.digest.digest(), signed=True)
            subtrees.append((digest, start, stop, hints.is_prose(element)))
    return Outline(blocks, subtrees)
