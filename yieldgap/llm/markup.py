"""Tokenize an HTML page into the start and end of each block element, and blocks of text.

A token is identified by its role, a hash of its path from the root and, for text, its content. The same tag at two
different paths in a layout therefore produces two different tokens.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import chain

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^>]*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset("body div section article main center td form".split())
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside dialog button select label".split()
)
TEXT_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd table tr th caption figure figcaption".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | BOILERPLATE_TAGS
    | TEXT_TAGS
    | {"address", "details", "summary", "fieldset", "hgroup"}
)
# Words in a class, id or role that indicate boilerplate rather than article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs
    pagination header masthead footer contentinfo sidebar aside complementary widget related share social newsletter
    subscribe cookie cookies consent notice alert popup modal dialog comment comments reply replies""".split()
)
# Words that are ignored when checking whether a name indicates boilerplate.
NEUTRAL_WORDS = frozenset(
    """site page global main primary secondary top bottom left right inline box bar block area section container
    wrapper slot unit list item link links button buttons icons tools form signup post posts articles stories reader
    user""".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"})


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    label: str
    path: int
    parent: "Element | None"
    suspect: bool = False
    hidden: bool = False


@dataclass(slots=True, eq=False)
class Token:
    """The start or end of ``element``, or a ``text`` block directly inside it. ``prose`` counts non-link characters."""

    role: int
    element: Element
    text: str = ""
    prose: int = 0


class ParsedPage:
    """Parse any string into ``elements`` and ``tokens``, in document order. Unclosed elements end with their parent."""

    def __init__(self, source: str):
        self.open = Element("body", "", 0, None)
        self.elements, self.tokens = [self.open], []
        self.open_tags = Counter()
        self.pieces = []
        self.linked = 0
        self.in_link = False
        self.muted_spans = 0
        parts = iter(MARKUP_PATTERN.split(source))
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(parts, parts, parts, parts, parts):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text and not self.muted_spans:
                self._add_text(text)
        self._end_block()
        while self.open.parent:
            self._close()

    def _add_text(self, text: str) -> None:
        text = html.unescape(text)
        self.pieces.append(text)
        self.linked += len(text) * self.in_link

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "span" and (
            self.muted_spans or any(_classify_attributes(attributes)[1:])
        ):
            self.muted_spans = max(self.muted_spans + (-1 if is_end_tag else 1), 0)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag in BLOCK_TAGS and not is_end_tag:
            self._end_block()
            while (
                self.open.tag == "p"
                or self.open.tag in HEADING_TAGS
                or self.open.tag in IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            label, is_boilerplate, is_hidden = _classify_attributes(attributes)
            path_hash = _hash_path(f"<{tag} {label}", self.open)
            self.open = Element(
                tag,
                label,
                path_hash,
                self.open,
                is_boilerplate or tag == "form",
                is_hidden,
            )
            self.open_tags[tag] += 1
            self.elements.append(self.open)
            self.tokens.append(Token(self.open.path, self.open))
        elif tag in BLOCK_TAGS:
            self._end_block()
            depth = self.open_tags[tag]
            while depth and self.open_tags[tag] == depth:
                self._close()

    def _close(self) -> None:
        self.tokens.append(Token(self.open.path + 1, self.open))
        self.open_tags[self.open.tag] -= 1
        self.open, self.in_link = self.open.parent, False

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.tokens.append(
                Token(
                    _hash_path(">" + text, self.open),
                    self.open,
                    text,
                    max(len(text) - self.linked, 0),
                )
            )
        self.pieces, self.linked, self.muted_spans = [], 0, 0


def _hash_path(name: str, parent: Element) -> int:
    return xxh3_64_intdigest(name.encode(), parent.path) >> 2


def _classify_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's label (its name words, without digits), whether it is boilerplate, and whether it is hidden.

    The whole name must indicate boilerplate: ``share-buttons`` matches, but ``share-price`` does not.
    """
    if not attributes:
        return "", False, False
    values = {
        name.lower(): value for name, value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    name_words = [
        [word.lower() for word in NAME_PART_PATTERN.findall(name)]
        for name in names.split()
    ]
    is_boilerplate = any(
        set() < set(words) - NEUTRAL_WORDS <= BOILERPLATE_WORDS for words in name_words
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return " ".join(chain.from_iterable(name_words)), is_boilerplate, is_hidden
