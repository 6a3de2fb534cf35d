"""Heuristics that locate a page's article using only that page's markup."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from portal_lake.llm.html_tree import (
    HEADINGS,
    Element,
    Page,
    TextRun,
    collapse_whitespace,
)

# Tags, ARIA roles and class/id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar
    social sponsor sponsored subscribe toolbar widget""".split()
)
# Class/id tokens that distinguish an article header from a site header.
_CONTENT_NAMES = frozenset("article entry post story".split())
_PARAGRAPH_TAGS = HEADINGS | frozenset("blockquote p pre".split())
_PROSE_TAGS = _PARAGRAPH_TAGS | frozenset("dd dt li td th".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" and "tag-cookies" describe the layout or topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART = re.compile("[a-z0-9]+")
_MAX_LINK_DENSITY = 0.8


class MarkupHints:
    """Identifies a page's boilerplate (menus, ads, comments, etc.) and its article container."""

    def __init__(self, page: Page):
        self._page = page
        self._headlined = page.with_ancestors(lambda element: element.tag == "h1")
        self._links = page.with_descendants(lambda element: element.tag == "a")
        self._furniture = self._find_furniture()
        self._marked = self._find_marked()
        container = self._marked or page.elements[0]
        self._body = (
            container if container.tag == "article" else self._narrowed(container)
        )

    def article_text(self, block: Sequence[TextRun]) -> str | None:
        """Return the article text in one block's runs, or None if there is none."""
        content_runs = [
            run
            for run in block
            if run.element not in self._furniture and self._body.holds(run.number)
        ]
        text = collapse_whitespace(content_runs)
        tag = block[0].element.block.tag
        link_text = collapse_whitespace(
            [run for run in content_runs if run.element in self._links]
        )
        allow_links = tag == "h1" or (
            tag in _PARAGRAPH_TAGS and self._body.parent is not None
        )
        is_menu = (
            link_text
            and not allow_links
            and _count_alphanumeric(link_text)
            >= _MAX_LINK_DENSITY * _count_alphanumeric(text)
        )
        return None if is_menu else text or None

    def is_prose(self, element: Element) -> bool:
        """Check if the element overlaps the article/main element or, if none, is a prose tag with no attributes."""
        if self._marked:
            return (
                element.start < self._marked.stop and self._marked.start < element.stop
            )
        return element.tag in _PROSE_TAGS and not element.attributes

    def _find_furniture(self) -> set[Element]:
        page, has_headline = self._page, self._headlined
        in_article = page.with_descendants(lambda element: element.tag == "article")
        in_content = in_article | page.with_descendants(_is_main)
        content_ancestors = page.with_ancestors(
            lambda el: _is_main(el) or (el.tag == "article" and el in has_headline)
        )
        char_offsets = [0, *accumulate(len(run.text.strip()) for run in page.runs)]

        def is_boilerplate(element: Element) -> bool:
            if element.tag in _BOILERPLATE_TAGS or _is_hidden_or_boilerplate(element):
                return True
            names = _names(element)
            is_content_header = element in has_headline and (
                element in in_content or names & _CONTENT_NAMES
            )
            is_site_header = (
                element.tag == "header" or "header" in names
            ) and not is_content_header
            is_comment = element.tag == "article" and element.parent in in_article
            if not (
                is_site_header
                or is_comment
                or element.tag == "form"
                or names & _BOILERPLATE_NAMES
            ):
                return False
            # Some sites wrap the whole page in a form or in a container named after its sidebar.
            has_most_text = (
                2 * (char_offsets[element.stop] - char_offsets[element.start])
                > char_offsets[-1]
            )
            return not (
                element in content_ancestors
                or (element in has_headline and has_most_text)
            )

        return page.with_descendants(is_boilerplate)

    def _find_marked(self) -> Element | None:
        """Find the article element, falling back to main. Prefer one with a headline, then the most text."""
        lengths = (
            0 if run.element in self._furniture else len(run.text.strip())
            for run in self._page.runs
        )
        char_offsets = [0, *accumulate(lengths)]

        def text_length(element: Element) -> int:
            return char_offsets[element.stop] - char_offsets[element.start]

        text_blocks = [
            element
            for element in self._page.elements
            if element.is_block and text_length(element)
        ]
        # An article without a headline may be a teaser, so require it to contain over a third of the page's text.
        eligible = (
            el
            for el in text_blocks
            if el in self._headlined or 3 * text_length(el) > char_offsets[-1]
        )
        candidates = [el for el in eligible if el.tag == "article"] or filter(
            _is_main, text_blocks
        )
        return max(
            candidates,
            key=lambda el: (el in self._headlined, text_length(el)),
            default=None,
        )

    def _narrowed(self, container: Element) -> Element:
        """Find the smallest element with the headline and largest paragraph group that is not a repeated section."""
        group_lengths: Counter[Element] = Counter()
        for run in self._page.runs[container.start : container.stop]:
            block = run.element.block
            if (
                run.element not in self._furniture
                and run.element not in self._links
                and block.tag not in HEADINGS
            ):
                group_lengths[
                    block.parent.block if block.tag in _PARAGRAPH_TAGS else block
                ] += len(run.text.strip())
        body = max(group_lengths, key=group_lengths.get, default=container)
        signature_counts = Counter(map(_element_signature, self._page.elements))
        while (
            body.parent
            and body is not container
            and (
                body not in self._headlined
                or signature_counts[_element_signature(body)] > 1
            )
        ):
            body = body.parent
        return body


def _element_signature(element: Element) -> tuple:
    """Return a key shared by sibling sections of the same article."""
    element_id = None if element.tag == "section" else element.attributes.get("id")
    return element.parent, element.tag, element.attributes.get("class") or element_id


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def _is_hidden_or_boilerplate(element: Element) -> bool:
    attrs = element.attributes
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    return bool(is_hidden) or attrs.get("role") in _BOILERPLATE_ROLES


def _names(element: Element) -> set[str]:
    values = [
        element.attributes[name]
        for name in ("class", "id")
        if name in element.attributes
    ]
    return (
        set(_NAME_PART.findall(_MODIFIER_CLASS.sub("", " ".join(values))))
        if values
        else set()
    )
