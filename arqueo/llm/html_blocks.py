"""Extract candidate content blocks from an HTML page based on its markup."""

import re
from collections import Counter
from enum import IntEnum
from html import unescape

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, a raw text element, a tag, or a declaration. Each may be truncated at the end of the page.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |[!?/][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# HTML elements grouped by behaviour.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var wbr""".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Keywords that indicate boilerplate in class names, ids and roles.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu menubar modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sharing sidebar social sponsor sponsored
    subscribe toolbar""".split()
)
# Boilerplate that never wraps a whole page. An article inside it is a teaser or a user comment.
_NON_CONTENT_KEYWORDS = frozenset(
    "aside comment comments complementary footer nav related replies template".split()
)
_ARTICLE_NAME = re.compile(
    r"article|(?:article|entry|post|story)[-_]*(?:body|content|text)"
)
_MAIN_NAME = re.compile(r"main|content|main[-_]?content")
# Names such as has-sidebar or tag-cookies describe a page, not a part of it.
_MODIFIER_KEYWORDS = frozenset("category has is no tag with without".split())


class ContentZone(IntEnum):
    """How strongly the markup indicates that text is the page's main content."""

    BESIDE_CONTENT = -3
    FURNITURE = -2
    ARTICLE_HEADER = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


def extract_content_blocks(html: str) -> tuple[list[str], bool]:
    """Return the page's text blocks in order, and whether the markup identifies them as an article.

    Entities are decoded and whitespace is collapsed. Menus, ads, comments and other boilerplate are
    detected by tag, role, class or id. Of the remaining text, only the highest-ranked zone is kept.
    Outside an article, a link-only block is treated as a menu. Some sites wrap the whole page in what
    looks like boilerplate, so an article inside boilerplate is used as a fallback when the page has
    no other content, unless it is nested in comments or teasers.
    """
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    reader = _Reader(finds_wrapped=False).read(parts)
    if not reader.blocks and reader.best != ContentZone.ARTICLE:
        reader = _Reader(finds_wrapped=True).read(parts)
    return [
        text for zone, text in reader.blocks if zone == reader.best
    ], reader.best == ContentZone.ARTICLE


class _Reader:
    """Collects text blocks while tracking open elements, tolerating missing and unmatched end tags."""

    def __init__(self, finds_wrapped: bool):
        self.blocks: list[tuple[ContentZone, str]] = []
        self.best = self._zone = self._block_zone = ContentZone.UNMARKED
        self._finds_wrapped = finds_wrapped
        self._open: list[tuple[str, ContentZone]] = []
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._has_prose = False

    def read(self, parts: list[str | None]) -> "_Reader":
        """Parse a page from the output of ``_MARKUP.split``."""
        self.text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self.close(tag.lower())
            elif tag:
                self.open(tag.lower(), attributes)
            if text:
                self.text(text)
        self.end_block()
        return self

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
            if tag in _SIBLING_CLOSED_TAGS and self._open and self._open[-1][0] == tag:
                self.close(tag)
            elif tag not in _VOID_TAGS and self._depths["p"]:
                self.close("p")
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        self._open.append((tag, self._zone))
        self._depths[tag] += 1
        # Ignore attributes inside code, where syntax highlighting uses classes such as "comment".
        if attributes and (self._depths["pre"] or self._depths["code"]):
            attributes = ""
        self._zone = _classify_zone(self._zone, tag, attributes)
        if (
            self._finds_wrapped
            and self._zone == ContentZone.FURNITURE
            and self.best != ContentZone.ARTICLE
        ):
            unwrapped_zone = _classify_zone(ContentZone.UNMARKED, tag, attributes)
            if unwrapped_zone in (ContentZone.ARTICLE, ContentZone.BESIDE_CONTENT):
                self._zone = unwrapped_zone
        if tag not in _INLINE_TAGS and self._zone > self.best:
            self.best = self._zone

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            closed_tag, self._zone = self._open.pop()
            self._depths[closed_tag] -= 1

    def text(self, text: str) -> None:
        if self._zone >= ContentZone.UNMARKED:
            self._pieces.append(unescape(text))
            self._block_zone = self._zone
            self._has_prose = self._has_prose or (
                not self._depths["a"] and any(map(str.isalnum, self._pieces[-1]))
            )

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            if text and (self._has_prose or self._block_zone == ContentZone.ARTICLE):
                self.blocks.append((min(self._block_zone, self.best), text))
            self._pieces, self._has_prose = [], False


def _classify_zone(parent_zone: ContentZone, tag: str, attributes: str) -> ContentZone:
    if tag == "main":
        return max(parent_zone, ContentZone.MAIN)
    if parent_zone <= ContentZone.FURNITURE or tag in ("html", "body"):
        return parent_zone
    if parent_zone == ContentZone.ARTICLE_HEADER:
        return ContentZone.ARTICLE if tag in _HEADING_TAGS else parent_zone
    boilerplate_types = {tag} & _BOILERPLATE_TAGS
    names = _extract_element_names(attributes) if attributes else []
    for words in (
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names
    ):
        if _MODIFIER_KEYWORDS.isdisjoint(words):
            boilerplate_types |= _BOILERPLATE_KEYWORDS.intersection(words)
    if boilerplate_types & _NON_CONTENT_KEYWORDS:
        return ContentZone.BESIDE_CONTENT
    if boilerplate_types or "hidden" in names:
        return (
            ContentZone.ARTICLE_HEADER
            if boilerplate_types == {"header"} and parent_zone == ContentZone.ARTICLE
            else ContentZone.FURNITURE
        )
    if tag == "article" or any(_ARTICLE_NAME.fullmatch(name.lower()) for name in names):
        return ContentZone.ARTICLE
    return (
        max(parent_zone, ContentZone.MAIN)
        if any(_MAIN_NAME.fullmatch(name.lower()) for name in names)
        else parent_zone
    )


def _extract_element_names(attributes: str) -> list[str]:
    """Return the element's class, id, role and itemprop values, plus ``hidden`` if it is not displayed."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return (
        " ".join(
            values.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        + ["hidden"] * is_hidden
    )
