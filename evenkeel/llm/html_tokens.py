"""Tokenize a web page into a flat sequence of tags and text runs, each labelled with its page zone.

Parsing is linear-time and lenient: unmatched end tags are ignored, and unclosed elements are closed with their parent.
"""

import html
import re
from collections import Counter
from collections.abc import Container
from typing import NamedTuple

from evenkeel.llm.html_hints import ARTICLE, MAIN, NO_MARK, parse_hints

# Page zones. With article markup, the article is MARKED and the rest is OUTSIDE; without it, content is UNMARKED.
# Boilerplate, detected by tag or class, is FURNITURE, or INSET if it is inside the marked article.
UNMARKED = "unmarked"
MARKED = "marked"
OUTSIDE = "outside"
FURNITURE = "furniture"
INSET = "inset"

# HTML elements, grouped by parsing and rendering behaviour.
_INLINE = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
    "span strike strong sub sup svg time tt u var wbr".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_NON_RENDERED = "iframe noscript script style template textarea title".split()

# Minimum prose word count for suspected boilerplate to be treated as an article wrapper.
_MIN_WRAPPER_WORDS = 25
# A marked element without the headline is a teaser if the unmarked prose is more than this many times as long.
_TEASER_RATIO = 4

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(?P<unseen>{'|'.join(_NON_RENDERED)})(?=[\s/>]).*?(?:</(?P=unseen)\s*>|\Z)"
    rf"|(?P<tag>/?[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_FORM_TAG = re.compile(r"</?form\b", re.IGNORECASE)
_ARTICLE_TAG = re.compile(r"<(?:article|main)\b", re.IGNORECASE)


class Token(NamedTuple):
    """A run of ``text`` inside element ``name`` or, if ``text`` is None, a tag such as ``p`` or ``/p``."""

    name: str
    zone: str
    text: str | None = None
    words: int = 0

    @property
    def ends_block(self) -> bool:
        return self.text is None and self.name.lstrip("/") not in _INLINE


class _Element(NamedTuple):
    name: str
    holder: str
    # Nesting depth within boilerplate: 1 for the outermost boilerplate element, 0 outside boilerplate.
    furniture: int
    # Strength of the main-content marker, and the ID of the element that carries it.
    mark: tuple[int, int]
    # Element ID: the offset in the page at which its start tag ends.
    number: int


class _RawToken(NamedTuple):
    """A token that has not been assigned a zone yet."""

    name: str
    element: _Element
    text: str | None = None
    words: int = 0

    @property
    def is_headline(self) -> bool:
        return self.name == "h1" and self.words > 0

    @property
    def prose_words(self) -> int:
        return 0 if self.name in ("a", "h1") else self.words


_ROOT_ELEMENT = _Element("", "body", 0, (NO_MARK, 0), 0)


def tokenize(page: str) -> list[Token]:
    """Return the page's tag and text tokens, with HTML entities decoded.

    Comments, non-rendered elements and tags nested inside boilerplate are omitted.
    """
    raw_tokens, parent_ids = _scan(page)
    if wrapper_ids := _find_layout_wrappers(raw_tokens, parent_ids):
        raw_tokens, _ = _scan(page, wrapper_ids)
    return _assign_zones(raw_tokens)


def _scan(
    page: str, wrapper_ids: Container[int] = ()
) -> tuple[list[_RawToken], dict[int, int]]:
    """Return the raw tokens and a mapping from element ID to parent ID, in document order."""
    raw_tokens: list[_RawToken] = []
    parent_ids: dict[int, int] = {}
    stack = [_ROOT_ELEMENT]
    open_tag_counts = Counter()

    def add_text(raw_text: str) -> None:
        if raw_text:
            text = html.unescape(raw_text)
            raw_tokens.append(
                _RawToken(stack[-1].holder, stack[-1], text, len(text.split()))
            )

    def close_element(name: str) -> _Element:
        while (element := stack.pop()).name != name:
            open_tag_counts[element.name] -= 1
        open_tag_counts[name] -= 1
        return element

    position = 0
    for markup in _MARKUP.finditer(page):
        add_text(page[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if tag.startswith("/"):
            element = close_element(tag[1:]) if open_tag_counts[tag[1:]] else stack[-1]
        else:
            if (
                open_tag_counts["p"]
                and not open_tag_counts["svg"]
                and tag not in _INLINE
                and tag not in _VOID
            ):
                close_element("p")
            if tag in _CLOSED_BY_SIBLING and stack[-1].holder == tag:
                close_element(tag)
            is_wrapper = position in wrapper_ids or (
                tag == "form" and _encloses_article(page, position)
            )
            element = _open(tag, markup["attributes"], stack[-1], position, is_wrapper)
            if tag not in _VOID and not f" {markup['attributes']}".endswith(
                (" /", '"/', "'/")
            ):
                parent_ids[position] = stack[-1].number
                stack.append(element)
                open_tag_counts[tag] += 1
        if element.furniture <= 1:
            raw_tokens.append(_RawToken(tag, element))
    add_text(page[position:])
    return raw_tokens, parent_ids


def _encloses_article(page: str, start: int) -> bool:
    """Check whether the form at ``start`` contains the article; some site builders wrap the whole page in a form."""
    next_form_tag = _FORM_TAG.search(page, start)
    return (
        _ARTICLE_TAG.search(
            page, start, next_form_tag.start() if next_form_tag else len(page)
        )
        is not None
    )


def _open(
    name: str, attributes: str, parent: _Element, element_id: int, is_wrapper: bool
) -> _Element:
    hints = parse_hints(name, attributes, in_marked=parent.mark[0] != NO_MARK)
    # Inside a code block, classes such as "comment" are only used for syntax highlighting.
    is_likely_boilerplate = (
        hints.seems_furniture and not is_wrapper and parent.holder != "pre"
    )
    in_boilerplate = hints.mark != MAIN and (
        parent.furniture or hints.is_furniture or is_likely_boilerplate
    )
    return _Element(
        name,
        name if name == "a" or name not in _INLINE else parent.holder,
        parent.furniture + 1 if in_boilerplate else 0,
        (hints.mark, element_id) if hints.mark > parent.mark[0] else parent.mark,
        element_id,
    )


def _find_layout_wrappers(
    raw_tokens: list[_RawToken], parent_ids: dict[int, int]
) -> set[int]:
    """Return the IDs of layout wrappers: elements containing a headline and at least a third of the prose.

    Applies only when every headline and article was classified as boilerplate. In that case, names
    such as "content-sidebar" describe the page layout rather than the element itself.
    """
    ids_with_headline = {
        token.element.number
        for token in raw_tokens
        if token.element.furniture and token.is_headline
    }
    content_tokens = (
        token for token in raw_tokens if token.words and not token.element.furniture
    )
    if not ids_with_headline or any(
        token.is_headline or token.element.mark[0] == ARTICLE
        for token in content_tokens
    ):
        return set()
    word_counts: Counter = Counter()
    for token in raw_tokens:
        word_counts[token.element.number] += token.prose_words
    for element_id, parent_id in reversed(parent_ids.items()):
        word_counts[parent_id] += word_counts[element_id]
        if element_id in ids_with_headline:
            ids_with_headline.add(parent_id)
    return {
        element_id
        for element_id in ids_with_headline
        if word_counts[element_id]
        >= max(_MIN_WRAPPER_WORDS, word_counts[_ROOT_ELEMENT.number] / 3)
    }


def _select_article(raw_tokens: list[_RawToken]) -> tuple[int, int] | None:
    """Return the marker with the highest strength-weighted word count, or None if there is none or it is a teaser."""
    content_tokens = [
        token for token in raw_tokens if token.words and not token.element.furniture
    ]
    word_counts: Counter = Counter()
    for token in content_tokens:
        word_counts[token.element.mark] += (
            token.prose_words
            if token.element.mark == _ROOT_ELEMENT.mark
            else token.words
        )
    unmarked_words = word_counts.pop(_ROOT_ELEMENT.mark, 0)
    article_mark = max(
        word_counts, key=lambda mark: word_counts[mark] * mark[0] ** 2, default=None
    )
    headline_marks = {
        token.element.mark for token in content_tokens if token.is_headline
    }
    return (
        None
        if headline_marks == {_ROOT_ELEMENT.mark}
        and unmarked_words > _TEASER_RATIO * word_counts[article_mark]
        else article_mark
    )


def _assign_zones(raw_tokens: list[_RawToken]) -> list[Token]:
    article_mark = _select_article(raw_tokens)

    def get_zone(element: _Element) -> str:
        if element.mark == article_mark:
            return INSET if element.furniture else MARKED
        return FURNITURE if element.furniture else OUTSIDE if article_mark else UNMARKED

    return [
        Token(name, get_zone(element), text, word_count)
        for name, element, text, word_count in raw_tokens
    ]
