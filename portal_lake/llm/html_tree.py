"""Parse possibly malformed HTML into elements and text runs, hashing each subtree in the same pass."""

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from xxhash import xxh3_64, xxh3_64_intdigest

# Matches comments, raw-text elements, tags and declarations. Any of them may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (?P<raw>script|style|title|textarea|noscript|iframe) (?=[\s>]) [^>]*+ (?<!/) .*? (?:</(?P=raw)[^>]*+>?|\Z)
        | (?P<closing>/)? (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+) >?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# No code point has this many digits, and Python's int() raises on strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,}")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning text runs ``[start, stop)``. ``digest`` hashes its tag path and subtree."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    path: int
    digest: xxh3_64
    start: int
    stop: int = 0
    block: "Element | None" = None

    @property
    def is_block(self) -> bool:
        return self.block is self

    def holds(self, run_number: int) -> bool:
        return self.start <= run_number < self.stop


class TextRun(NamedTuple):
    """Decoded text between two tags. Runs with the same ``block_no`` have no block boundary between them."""

    number: int
    text: str
    element: Element
    block_no: int


def collapse_whitespace(runs: Iterable[TextRun]) -> str:
    """Concatenate the runs' text, trim it and collapse consecutive whitespace to a single space."""
    return " ".join("".join(run.text for run in runs).split())


class Page:
    """A parsed HTML page with ``elements`` in document order (root first) and text ``runs``."""

    def __init__(self, markup: str):
        self._open = Element("", {}, None, 0, xxh3_64(), 0)
        self._open.block = self._open
        self._open_by_tag: dict[str, list[Element]] = defaultdict(list)
        self._block_no = 0
        self.elements, self.runs = [self._open], []
        offset = int(markup.startswith("\N{BYTE ORDER MARK}"))
        for token in _MARKUP.finditer(markup):
            self._add_text(markup[offset : token.start()])
            offset = token.end()
            closing, tag, attributes = token.group("closing", "tag", "attributes")
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(markup[offset:])
        while self._open.parent:
            self._close(self._open)
        self._open.stop = len(self.runs)

    def with_descendants(self, predicate: Callable[[Element], bool]) -> set[Element]:
        selected = set()
        for element in self.elements:
            if element.parent in selected or predicate(element):
                selected.add(element)
        return selected

    def with_ancestors(self, predicate: Callable[[Element], bool]) -> set[Element]:
        selected = set()
        for element in filter(predicate, self.elements):
            while element and element not in selected:
                selected.add(element)
                element = element.parent
        return selected

    def _add_text(self, raw_text: str) -> None:
        if text := html.unescape(_OVERLONG_REFERENCE.sub("&#0", raw_text)):
            self._open.digest.update(" ".join(text.split()).encode())
            self.runs.append(TextRun(len(self.runs), text, self._open, self._block_no))

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._block_no += 1
            while (
                self._open.block.tag == "p"
                or self._open.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._open.block)
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag != "a" and not is_block and attributes.endswith("/"))
        ):
            return
        parsed_attrs = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        path_hash = xxh3_64_intdigest(tag.encode(), self._open.path)
        element = Element(
            tag,
            parsed_attrs,
            self._open,
            path_hash,
            xxh3_64(seed=path_hash),
            len(self.runs),
        )
        element.block = element if is_block else self._open.block
        self.elements.append(element)
        self._open_by_tag[tag].append(element)
        self._open = element

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag``. Ignore unmatched end tags and inline ones that would close a block."""
        candidates = self._open_by_tag[tag]
        if candidates and (
            candidates[-1].is_block or candidates[-1].block is self._open.block
        ):
            self._close(candidates[-1])

    def _close(self, element: Element) -> None:
        """Close ``element`` and all of its open descendants."""
        while self._open is not element.parent:
            child, self._open = self._open, self._open.parent
            child.stop = len(self.runs)
            self._open_by_tag[child.tag].pop()
            self._open.digest.update(child.digest.digest())
            self._block_no += child.is_block
