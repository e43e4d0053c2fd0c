"""Tokenize possibly malformed HTML into a balanced stream of start tags, end tags and text blocks."""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML tag names, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s samp small source "
    "span strike strong sub sup time tt u var wbr".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = (
    "iframe",
    "noscript",
    "script",
    "style",
    "template",
    "textarea",
    "title",
)
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Elements with optional end tags: start tag -> (tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tag names, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle adv advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class names with these prefixes, such as "has-sidebar" or "tag-social", describe the page rather than the element.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S*")

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"

# Elements nested deeper than this still split text blocks, but emit no start or end tags of their own.
_MAX_DEPTH = 100

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")


class StartTag(NamedTuple):
    """An element's start tag. `name` is derived from its class or id, and `role` is its declared semantic role."""

    tag: str
    name: str = ""
    role: str = ""


class TextBlock(NamedTuple):
    """Text between elements, with entities decoded and whitespace collapsed. `linked` counts characters in links."""

    text: str
    linked: int


END_TAG = None


def _parse_start_tag(tag: str, attribute_text: str) -> StartTag:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    names = _DESCRIPTIVE_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    ).split()
    words = {
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    }
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if is_hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        role = FURNITURE
    elif tag == "header" or "header" in words:
        role = HEADER
    elif (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        role = ARTICLE
    else:
        role = MAIN if "main" in (tag, attributes.get("role")) else ""
    return StartTag(
        tag,
        "-".join(_NAME_WORD_PATTERN.findall(names[0])).lower() if names else "",
        role,
    )


def _iter_tags(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(preceding_text, is_end, tag, attributes)` for each tag. Comments have an empty tag and attributes."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        is_end, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(is_end), (
            "" if tag in _SKIPPED_TAGS else tag
        ), attributes
        position = match.end()
        if tag in _SKIPPED_TAGS and not is_end and not attributes.endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
    yield html[position:], True, "html", ""


def _count_remaining_open_tags(open_tags: list[str], is_end: bool, tag: str) -> int:
    """Return how many of `open_tags` remain open after this tag."""
    tags_to_close, scope_tags = (
        ({tag}, ()) if is_end else _IMPLIED_END_TAGS.get(tag, ((), open_tags))
    )
    for depth in reversed(range(len(open_tags))):
        if open_tags[depth] in tags_to_close:
            return depth
        if open_tags[depth] in scope_tags:
            break
    in_paragraph = bool(open_tags) and (
        open_tags[-1] == "p" or open_tags[-1] in HEADING_TAGS
    )
    return len(open_tags) - (
        in_paragraph
        and not is_end
        and tag not in _INLINE_TAGS
        and tag not in ("button", "svg")
    )


def tokens(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Yield the tags and text blocks of a page, with one `END_TAG` for every `StartTag`.

    Scripts, styles and comments are skipped, and inline markup is reduced to its text.
    """
    open_tags = []
    fragments = []
    link_chars = 0
    in_link = False
    for text, is_end, tag, attributes in _iter_tags(html):
        if text:
            fragments.append(
                unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            link_chars += in_link * len(fragments[-1].strip())
        if tag == "br":
            fragments.append(" ")
        if tag == "a":
            in_link = not is_end and "href" in attributes.lower()
        if tag in ("", "br"):
            continue
        opens_element = (
            not is_end and tag not in _CONTENTLESS_TAGS and not attributes.endswith("/")
        )
        if tag in _INLINE_TAGS and tag not in open_tags:
            if not (
                opens_element
                and attributes
                and _parse_start_tag(tag, attributes).role == FURNITURE
            ):
                continue

        if block := " ".join("".join(fragments).split()):
            yield TextBlock(block, min(link_chars, len(block)))
        fragments, link_chars = [], 0
        for _ in range(
            len(open_tags) - _count_remaining_open_tags(open_tags, is_end, tag)
        ):
            open_tags.pop()
            in_link = False
            yield END_TAG
        if opens_element and len(open_tags) < _MAX_DEPTH:
            open_tags.append(tag)
            yield _parse_start_tag(tag, attributes)
    yield from [END_TAG] * len(open_tags)
