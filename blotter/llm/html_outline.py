"""Parse an HTML page into text blocks and the element subtrees that contain them.

The parser is lenient, like a browser: end tags may be missing or unmatched, and a `<` that opens
no tag is treated as text. Elements that the markup identifies as non-content are skipped.
"""

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

_TAG_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z))""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.I)
    for name in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "noframes",
    )
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sharing sidebar social sponsor sponsored
    subscribe topbar""".split()
)
# A class such as "has-sidebar" describes the surrounding layout, not the element itself.
_LAYOUT_WORDS = {"has", "no", "with", "without", "layout", "tag", "category"}

PAGE, MAIN, ARTICLE = range(3)


class Block(NamedTuple):
    """A run of text between block-level tags, with its region: `PAGE`, `MAIN` or `ARTICLE`."""

    text: str
    region: int
    only_links: bool


class Subtree(NamedTuple):
    """An element spanning blocks `start` to `end` (exclusive), with a hash of its tags and text."""

    signature: int
    start: int
    end: int


class _Element(NamedTuple):
    name: str
    region: int
    is_chrome: bool
    first_block: int
    children: list[bytes]


class Outline:
    """A parsed page, with `blocks` in document order and `subtrees` in post-order."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.subtrees: list[Subtree] = []
        self._open = [_Element("", PAGE, False, 0, [])]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._only_links = False, True
        for text, is_end_tag, name, attributes in _tokens(html):
            if text and not self._open[-1].is_chrome:
                self._pieces.append(unescape(text))
                self._only_links &= self._in_link or not any(
                    map(str.isalnum, self._pieces[-1])
                )
            if name == "a":
                self._in_link = not is_end_tag
            if name == "br":
                self._pieces.append(" ")
            elif is_end_tag:
                self._end(name)
            elif (
                name in _BLOCK_TAGS
                or name in _BOILERPLATE_TAGS
                or attributes
                or self._n_open[name]
            ):
                self._start(name, attributes)
        while len(self._open) > 1:
            self._close()
        self._end_block()

    def _start(self, name: str, raw_attrs: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].name == "p" or self._open[
                -1
            ].name in _IMPLIED_END_TAGS.get(name, ()):
                self._close()
        if (
            name in _VOID_TAGS
            or name in ("html", "body")
            or name == "svg"
            and raw_attrs[-1:] == "/"
        ):
            return
        parent = self._open[-1]
        attrs = {
            key.lower(): "".join(value)
            for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        region = max(parent.region, _classify_region(name, attrs))
        is_boilerplate = parent.is_chrome or _is_boilerplate(name, attrs, region)
        if name in _BLOCK_TAGS or is_boilerplate:
            self._open.append(
                _Element(name, region, is_boilerplate, len(self.blocks), [])
            )
            self._n_open[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[name]:
            while self._close() != name:
                pass

    def _close(self) -> str:
        if self._open[-1].name in _BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        self._n_open[element.name] -= 1
        if element.children:
            content = b"".join([element.name.encode(), *element.children])
            self._add_subtree(content, element.first_block)
        return element.name

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._open[-1].region, self._only_links))
            self._add_subtree(text.encode(), len(self.blocks) - 1)
        self._pieces, self._only_links = [], True

    def _add_subtree(self, content: bytes, first_block: int) -> None:
        content_hash = blake2b(content, digest_size=8).digest()
        self._open[-1].children.append(content_hash)
        signature = int.from_bytes(content_hash, signed=True)
        self.subtrees.append(Subtree(signature, first_block, len(self.blocks)))


def _tokens(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(preceding_text, is_end_tag, name, attributes)` for each tag."""
    position = 0
    while tag := _TAG_PATTERN.search(html, position):
        slash, name, attributes = tag.groups("")
        name = name.lower()
        yield html[position : tag.start()], bool(slash), name, attributes
        position = tag.end()
        if name in _RAW_TEXT_END_PATTERNS and not slash:
            position = _RAW_TEXT_END_PATTERNS[name].search(html, position).end()
            yield "", True, name, ""
    yield html[position:], True, "", ""


def _classify_region(name: str, attributes: dict[str, str]) -> int:
    hints = (name, attributes.get("role"), attributes.get("itemprop"))
    return (
        ARTICLE
        if "article" in hints or "articleBody" in hints
        else MAIN * ("main" in hints)
    )


def _is_boilerplate(name: str, attributes: dict[str, str], region: int) -> bool:
    if name in _BOILERPLATE_TAGS or name == "header" and region == PAGE:
        return True
    if "hidden" in attributes or attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    if attributes.get("aria-hidden") == "true" or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    labels = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in _NAME_PART_PATTERN.findall(label)} for label in labels
    )
    return any(
        words & _BOILERPLATE_WORDS
        and not words & _LAYOUT_WORDS
        or region == PAGE
        and words - {"site", "page", "main", "top"} == {"header"}
        for words in word_sets
    )
