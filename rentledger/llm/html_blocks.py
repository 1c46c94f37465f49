"""Parse HTML into a flat list of text blocks and compute features for boilerplate detection."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_prose",
    "in_furniture",
    "in_article",
    "beside_article",
)

# Tags grouped by their semantics in the HTML standard.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea "
    "title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tokens in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer header masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not identify the element's role.
_QUALIFIED_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:\S*-)?(?:has|no|with|tag|category)-\S+"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class ElementContext(NamedTuple):
    """State that text inherits from its enclosing elements.

    ``block`` is the tag of the nearest block-level ancestor. ``furniture`` is the id of the nearest
    boilerplate ancestor (a menu, footer, etc.), or 0 if there is none.
    """

    tag: str = ""
    block: str = ""
    unseen: bool = False
    linked: bool = False
    furniture: int = 0
    in_article: bool = False


class Block(NamedTuple):
    text: str
    link_density: float
    place: ElementContext


def parse_text_blocks(html: str) -> list[Block]:
    """Return the visible text between block-level tags, in document order.

    Character references are decoded, and whitespace and line breaks are collapsed to one space.
    Missing end tags are inferred, and unmatched ones are ignored.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser rejects unrecognized ones.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    return parser.blocks


def compute_block_features(blocks: list[Block]) -> np.ndarray:
    """Return a page's feature matrix, with one row per block and the columns in ``FEATURES``."""
    text_features = np.array(
        [(0, 0), *((b.text.count(" ") + 1, b.link_density) for b in blocks), (0, 0)]
    )
    contexts = [block.place for block in blocks]
    non_boilerplate_ids = {0} | _find_page_wrappers(blocks)
    has_article = any(
        context.in_article and context.furniture in non_boilerplate_ids
        for context in contexts
    )
    markup_features = [
        (
            context.block in _HEADING_TAGS,
            context.block in _PROSE_TAGS,
            context.furniture not in non_boilerplate_ids,
            context.in_article,
            has_article and not context.in_article,
        )
        for context in contexts
    ]
    return np.hstack(
        [
            text_features[1:-1],
            text_features[:-2],
            text_features[2:],
            np.reshape(markup_features, (-1, 5)),
        ],
        dtype=float,
    )


def _find_page_wrappers(blocks: list[Block]) -> set[int]:
    """Return ids of boilerplate elements that wrap the page, holding an h1 and most of the text."""
    text_lengths = Counter()
    for text, link_density, context in blocks:
        if context.in_article and not context.furniture:
            return set()
        text_lengths[context.furniture] += (
            len(text) * (1 - link_density) * (context.block != "h1")
        )
    ids_with_h1 = {
        block.place.furniture for block in blocks if block.place.block == "h1"
    }
    total_length = text_lengths.total()
    return {
        element_id
        for element_id in ids_with_h1
        if 2 * text_lengths[element_id] > total_length
    }


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._places = [ElementContext()]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked_characters = self._elements = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")
        elif self._breaks(tag):
            self._end_block()
            while self._places[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, "").split(),
            ):
                self.handle_endtag(self._places[-1].block)
        if tag not in _VOID_TAGS:
            self._elements += 1
            self._places.append(
                _build_child_context(self._places[-1], tag, dict(attrs), self._elements)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed_tag = self._places[-1].tag
            if self._breaks(closed_tag):
                self._end_block()
            self._places.pop()
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        context = self._places[-1]
        if not context.unseen:
            self._parts.append(data)
            if context.linked:
                self._linked_characters += sum(map(len, data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()

    def _breaks(self, tag: str) -> bool:
        return not (
            tag in _INLINE_TAGS or tag in _HIDDEN_TAGS or self._places[-1].unseen
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_density = self._linked_characters / (len(text) - text.count(" "))
            self.blocks.append(Block(text, link_density, self._places[-1]))
        self._parts, self._linked_characters = [], 0


def _build_child_context(
    parent: ElementContext, tag: str, attrs: dict[str, str | None], element_id: int
) -> ElementContext:
    hidden_by_attrs = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS or hidden_by_attrs
    in_link = parent.linked or tag == "a" and "href" in attrs
    if tag in _INLINE_TAGS or is_hidden:
        return ElementContext(
            tag, parent.block, is_hidden, in_link, parent.furniture, parent.in_article
        )

    name_tokens = set()
    if attrs and tag not in ("html", "body", "main") and tag not in _HEADING_TAGS:
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        name_tokens = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _QUALIFIED_NAME_PATTERN.sub("", attr_text)
            )
        }
    boilerplate_markers = name_tokens & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    # A header inside an article contains the headline, so it is not boilerplate.
    if parent.in_article:
        boilerplate_markers.discard("header")
    boilerplate_id = element_id if boilerplate_markers else parent.furniture
    in_article = (
        parent.in_article
        or tag in ("article", "main")
        or bool(name_tokens & _ARTICLE_NAMES)
    )
    return ElementContext(tag, tag, is_hidden, in_link, boilerplate_id, in_article)
