"""Heuristics that classify an HTML element as main content or boilerplate from its start tag."""

import re
from typing import NamedTuple

# Main-content markers, from weakest to strongest.
NO_MARK, MAIN, ARTICLE = range(3)

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer menu nav select svg".split()
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Site header names, matched exactly: within a longer name, "header" often refers to an article or section header.
_HEADER_NAMES = frozenset(["header", "site-header"])

_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Modifier classes describe what an element contains or how it is categorized, not what it is.
_MODIFIER_CLASS = re.compile(r"(?<!\S)\S*?\b(?:has|with|no|tag|category)-\S*")
# Allow a trailing digit, as in "sidebar2", but skip letters between digits in generated names such as "3ad7".
_WORD = re.compile(r"(?<![a-z0-9])[a-z]++(?=[0-9]?(?![a-z0-9]))")


class ElementHints(NamedTuple):
    """Element classification: ``is_furniture`` is definite boilerplate, ``seems_furniture`` may be a page wrapper."""

    mark: int = NO_MARK
    is_furniture: bool = False
    seems_furniture: bool = False


def parse_hints(tag: str, attribute_text: str, in_marked: bool) -> ElementHints:
    """Parse the hints from a start tag. A header inside a marked element is treated as part of the article."""
    if tag in ("html", "body"):
        return ElementHints()
    attributes = {
        key.lower(): "".join(value)
        for key, *value in reversed(_ATTRIBUTE.findall(attribute_text))
    }
    # Ignore the id of a heading, which is usually a slug of its text.
    hint_attributes = (
        ("class", "role", "itemprop")
        if tag in _HEADINGS
        else ("class", "role", "itemprop", "id")
    )
    names = " ".join(attributes[key] for key in hint_attributes if key in attributes)
    words = _split_names(names) if names else ()
    is_main = tag == "main" or attributes.get("role") == "main"
    is_header_div = not _HEADER_NAMES.isdisjoint(names.lower().split()) and tag == "div"
    return ElementHints(
        mark=(
            ARTICLE
            if tag == "article" or "articlebody" in words
            else MAIN if is_main else NO_MARK
        ),
        is_furniture=tag in _BOILERPLATE_ELEMENTS
        or (tag == "header" and not in_marked)
        or _is_hidden(attributes),
        seems_furniture=tag == "form"
        or (is_header_div and not in_marked)
        or not _BOILERPLATE_WORDS.isdisjoint(words),
    )


def _split_names(names: str) -> list[str]:
    """Split names into words. Camel-case names are returned both whole and split, to match "sideBar" and "adSlot"."""
    variants = f"{names} {_CAMEL_CASE_BOUNDARY.sub('-', names)}".lower()
    return _WORD.findall(_MODIFIER_CLASS.sub("", variants))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or "hidden" in attributes.get("class", "").split()
        or attributes.get("aria-hidden") == "true"
        or _DISPLAY_NONE.search(attributes.get("style", "")) is not None
    )
