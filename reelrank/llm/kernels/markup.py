"""Extract the text nodes of an HTML page, along with features of their ancestor elements.

A node's path is a bitmask with one bit for each known ancestor tag, one for each role inferred from
ancestor tags or attributes, and hashed bits for all other names.
"""

import re
import zlib
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

# HTML tags grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset("a b code em i label small span strong time".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOX_TAGS = set(
    "article aside center dialog div footer form header main nav section td".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names, classes, ids and ARIA roles that indicate an element's purpose.
BOILERPLATE_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    "header": "header masthead topbar",
    "footer": "footer foot contentinfo copyright colophon",
    "sidebar": "aside sidebar side complementary widget related recommended",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup disclaimer",
    "advert": "ad ads advert advertisement adsbygoogle banner sponsor sponsored promo",
    "form": "form button select search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond discussion",
    "sharing": "share sharing social",
}
CONTENT_KEYWORDS = {"article": "article post entry story", "main": "main content"}

_ROLE_BY_KEYWORD = {
    word: role
    for role, keywords in (BOILERPLATE_KEYWORDS | CONTENT_KEYWORDS).items()
    for word in keywords.split()
}
_FEATURE_NAMES = [
    *sorted(BLOCK_TAGS | INLINE_TAGS),
    *(f"@{role}" for role in BOILERPLATE_KEYWORDS | CONTENT_KEYWORDS),
]
FEATURE_BITS = {
    name: 1 << index for index, name in enumerate([*_FEATURE_NAMES, "@hidden"])
}
PATH_BITS = 128
BOILERPLATE_MASK = sum(
    FEATURE_BITS[f"@{role}"] for role in (*BOILERPLATE_KEYWORDS, "hidden")
)

_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_END_TAG = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as "has-sidebar" and "category-social" do not describe the element's own role.
_LAYOUT_CLASS = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S*+")
_OVERLONG_REFERENCE = re.compile(r"(?<=&#)0*+(\d{0,8})\d*+(?<=\d{8})")


class TextNode(NamedTuple):
    """An HTML text node. Nodes with the same ``block`` concatenate into one paragraph.

    ``boxes`` holds the ids of the node's two innermost layout containers.
    """

    block: int
    path: int
    boxes: tuple[int, int]
    text: str


class _Element(NamedTuple):
    tag: str
    path: int
    boxes: tuple[int, int]
    block_tag: str


def _hashed_bit(name: str) -> int:
    return 1 << len(FEATURE_BITS) + zlib.crc32(name.encode()) % (
        PATH_BITS - len(FEATURE_BITS)
    )


def _element_bits(tag: str, attributes: str) -> int:
    """Return the feature bits that an element adds to the paths of its descendant text nodes."""
    bits = FEATURE_BITS.get(tag) or _hashed_bit(tag)
    words = [tag] if tag in _ROLE_BY_KEYWORD else []
    for name, value in _ATTRIBUTE.findall(
        "" if tag in ("html", "body") else attributes
    ):
        if name.lower() in ("class", "id", "role"):
            words += re.findall(r"[A-Z]?[a-z]+|[A-Z]+", _LAYOUT_CLASS.sub("", value))
        elif (
            name.lower() == "hidden"
            or name.lower() == "style"
            and _INVISIBLE.search(value)
        ):
            bits |= FEATURE_BITS["@hidden"]
    for word in map(str.lower, words):
        bits |= (
            FEATURE_BITS[f"@{_ROLE_BY_KEYWORD[word]}"]
            if word in _ROLE_BY_KEYWORD
            else _hashed_bit(word)
        )
    return bits


class _OpenElementStack:
    """Tracks the currently open elements, closing those whose optional end tags were omitted."""

    def __init__(self):
        self.stack = [_Element("", 0, (0, 0), "")]
        self.depths = Counter()
        self.box_numbers = count(1)

    @property
    def top(self) -> _Element:
        return self.stack[-1]

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and self.top.block_tag == "p":
            self.close("p")
        elif tag == "a":
            self.close("a")
        while self.top.block_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(self.top.block_tag)
        if tag in _VOID_TAGS:
            return
        _, path, boxes, block_tag = self.top
        if tag == "main":
            # Ancestors of <main> are layout wrappers, so clear the inherited boilerplate bits.
            path &= ~BOILERPLATE_MASK
        if tag in _BOX_TAGS:
            boxes = next(self.box_numbers), boxes[0]
        path |= _element_bits(tag, attributes)
        self.stack.append(
            _Element(tag, path, boxes, tag if tag in BLOCK_TAGS else block_tag)
        )
        self.depths[tag] += 1

    def close(self, tag: str) -> None:
        depth = self.depths[tag]
        while depth and self.depths[tag] == depth:
            if tag in INLINE_TAGS and self.top.tag in BLOCK_TAGS:
                break
            self.depths[self.stack.pop().tag] -= 1


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(r"0\1", text)
    return unescape(text)


def extract_text_nodes(html: str) -> list[TextNode]:
    """Return a page's renderable text nodes in order, with entities decoded and ``<br>`` as a space."""
    nodes, elements = [], _OpenElementStack()
    block, position, separator = 0, 0, ""
    while position < len(html):
        match = _MARKUP.search(html, position)
        text = _decode_entities(html[position : match.start() if match else len(html)])
        if text.isspace():
            separator = " "
        elif text:
            nodes.append(
                TextNode(block, elements.top.path, elements.top.boxes, separator + text)
            )
            separator = ""
        if not match:
            break
        position, (closing, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        block += tag in BLOCK_TAGS
        if tag == "br":
            separator = " "
        elif closing:
            elements.close(tag)
        elif tag in _END_TAG:
            if not attributes.endswith("/"):
                position = _END_TAG[tag].search(html, position).end()
        elif tag:
            elements.open(tag, attributes)
    return nodes
