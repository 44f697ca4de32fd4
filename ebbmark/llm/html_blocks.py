"""Split an HTML page into a flat list of text blocks in a single pass that tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

BLOCK_SCHEMA = """struct<text: string, words: int, link_density: double, heading: int, paragraph: int, furniture: int,
    zone: int, sibling_share: double, under_title: int>"""

# Values of ``zone``: outside the article markup, on a page with no article markup, or inside it.
OUTSIDE, UNMARKED, INSIDE = range(3)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_PART = re.compile(
    r"\b(?:has|with|no|tag|category)[-_][\w-]+|([A-Z]+(?![a-z])|[A-Z]?[a-z]+)"
)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(\d{8,})")

_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg video".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_PARAGRAPH_TAGS = frozenset("blockquote dd dt li p pre".split())
_CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "p": {"p"},
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
}

# Tags and class, id and role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright disclaimer discussion foot footer gdpr legal login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
_ARTICLE_TAGS = {"article": 3, "main": 2}
_ARTICLE_WORDS = frozenset("article content entry main post story".split())


@dataclass(eq=False, slots=True)
class _Container:
    """A layout element spanning the block indices ``[first, after)``."""

    parent: _Container | None
    first: int
    after: int = 0


@dataclass(eq=False, slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors.

    ``article`` ranks how strongly the markup indicates main content. ``furniture`` is the id of the nearest
    enclosing boilerplate element, or 0 if there is none.
    """

    container: _Container
    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: int = 0
    paragraph: bool = False
    article: int = 0
    furniture: int = 0

    def child(
        self, tag: str, attributes: str, element_id: int, next_block_index: int
    ) -> _Element:
        attribute_words = _extract_attribute_words(attributes)
        article_level = max(
            self.article,
            _ARTICLE_TAGS.get(tag, not attribute_words.isdisjoint(_ARTICLE_WORDS)),
        )
        is_page_header = (
            tag == "header" or "header" in attribute_words
        ) and not article_level
        is_boilerplate = (
            is_page_header
            or tag in _BOILERPLATE_TAGS
            or not attribute_words.isdisjoint(_BOILERPLATE_WORDS)
        )
        return _Element(
            (
                _Container(self.container, next_block_index)
                if tag in _CONTAINER_TAGS
                else self.container
            ),
            tag,
            self.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            (self.link and tag not in _PARAGRAPH_TAGS)
            or (tag == "a" and "href" in attributes.lower()),
            _HEADING_LEVELS.get(tag, self.heading if tag in _INLINE_TAGS else 0),
            tag in _PARAGRAPH_TAGS or (self.paragraph and tag not in _CONTAINER_TAGS),
            article_level,
            element_id if is_boilerplate else self.furniture,
        )


class _Block(NamedTuple):
    words: list[str]
    link_density: float
    element: _Element


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the lowercased words in class, id, role and itemprop values, skipping modifiers such as 'has-sidebar'."""
    return {
        word.lower()
        for value in _NAMING_ATTRIBUTE.findall(attributes)
        for word in _NAME_PART.findall(value)
    }


def _is_hidden(attributes: str) -> bool:
    if "hidden" not in attributes and "none" not in attributes:
        return False
    return "hidden" in re.split(r"[\s=]+", _QUOTED.sub("", attributes)) or bool(
        _HIDDEN_STYLE.search(attributes)
    )


class _BlockParser:
    def __init__(self) -> None:
        self.open = [_Element(_Container(None, 0))]
        self.open_tags = Counter({"": 1})
        self.pieces: list[tuple[str, _Element]] = []
        self.blocks: list[_Block] = []

    def text(self, raw_text: str) -> None:
        if raw_text and not self.open[-1].unseen:
            sanitized = _LONG_NUMERIC_ENTITY.sub(
                lambda match: f"&#{match[1].lstrip('0')[:8] or 0}", raw_text
            )
            self.pieces.append((html.unescape(sanitized), self.open[-1]))

    def start(self, tag: str, attributes: str, element_id: int) -> None:
        while self.open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.end(self.open[-1].tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            attributes = "" if tag in ("html", "body") else attributes
            self.open.append(
                self.open[-1].child(tag, attributes, element_id, len(self.blocks))
            )
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        while self.open_tags[tag]:
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            closed.container.after = len(self.blocks)
            if closed.tag == tag:
                return

    def end_block(self) -> None:
        if words := "".join(piece for piece, _ in self.pieces).split():
            link_chars = sum(
                len("".join(piece.split()))
                for piece, element in self.pieces
                if element.link
            )
            _, element = max(self.pieces, key=lambda piece: len(piece[0].strip()))
            self.blocks.append(
                _Block(words, link_chars / sum(map(len, words)), element)
            )
        self.pieces = []


def text_blocks(page: str) -> list[tuple]:
    """Split the visible text at block-level tags and line breaks into ``BLOCK_SCHEMA`` tuples, in document order.

    ``link_density`` is the fraction of characters inside links. ``heading`` is 1 for the title and 2 for other
    headings. ``under_title`` is 1 from the title to the end of its container, 0 elsewhere, and -1 if the page has no
    title. ``sibling_share`` is the word count of the block's container relative to that of the title's range, or of
    the whole page for blocks outside that range. It excludes link text and boilerplate.
    """
    parser, position = _BlockParser(), 0
    for element_id, match in enumerate(_MARKUP.finditer(page), 1):
        parser.text(page[position : match.start()])
        position, (_, closing, tag, attributes) = match.end(), match.groups()
        if tag := tag and tag.lower():
            if (
                parser.pieces
                and tag not in _INLINE_TAGS
                and tag not in _NON_TEXT_TAGS
                and not parser.open[-1].unseen
            ):
                parser.end_block()
            if closing:
                parser.end(tag)
            else:
                parser.start(tag, attributes, element_id)
    parser.text(page[position:])
    parser.end_block()
    parser.end("")
    return _extract_block_features(parser.blocks) if parser.blocks else []


def _extract_block_features(blocks: list[_Block]) -> list[tuple]:
    is_boilerplate = _flag_boilerplate(blocks)
    weights = [
        0 if flag else len(block.words) * (1 - block.link_density)
        for block, flag in zip(blocks, is_boilerplate)
    ]
    containers = [_find_shared_container(block.element.container) for block in blocks]
    container_weights = Counter()
    for container, weight in zip(containers, weights):
        container_weights[container] += weight
    article_range = _find_article_range(blocks, is_boilerplate, weights)
    totals = {
        False: max(sum(weights), 1),
        True: max(sum(weights[article_range.start : article_range.stop]), 1),
    }
    article_level = _article_level(blocks, weights, article_range or range(len(blocks)))
    return [
        (
            " ".join(words),
            len(words),
            link_density,
            1 if i in article_range[:1] else 2 * bool(element.heading),
            int(element.paragraph),
            int(is_boilerplate[i]),
            (
                UNMARKED
                if not article_level
                else INSIDE if element.article >= article_level else OUTSIDE
            ),
            min(container_weights[containers[i]] / totals[i in article_range], 1.0),
            int(i in article_range) if article_range else -1,
        )
        for i, (words, link_density, element) in enumerate(blocks)
    ]


def _flag_boilerplate(blocks: list[_Block]) -> list[bool]:
    """Flag the blocks inside boilerplate elements.

    An element containing an h1 and most of the non-h1 words is exempt, as some sites wrap the whole page in a form.
    """
    word_counts = Counter()
    for block in blocks:
        if block.element.heading != 1:
            word_counts[block.element.furniture] += len(block.words)
    ids_with_h1 = {
        block.element.furniture for block in blocks if block.element.heading == 1
    }
    half = word_counts.total() / 2
    wrapper_ids = {0} | {
        element_id for element_id in ids_with_h1 if word_counts[element_id] > half
    }
    return [block.element.furniture not in wrapper_ids for block in blocks]


def _find_shared_container(container: _Container) -> _Container:
    """Return the nearest container with multiple blocks, since some sites wrap each paragraph separately."""
    while container.parent and container.after - container.first < 2:
        container = container.parent
    return container


def _find_article_range(
    blocks: list[_Block], is_boilerplate: list[bool], weights: list[float]
) -> range:
    """Return the block range from the title to the end of the article's container.

    That is the title's nearest container in which at least a fifth of the page's words follow the title. The title
    comes from the last container with an h1 in the first third of the words; an earlier h1 is taken as the site name.
    """
    prefix_sums = [0, *accumulate(weights)]
    h1_indices = [
        i
        for i, block in enumerate(blocks)
        if block.element.heading == 1 and not is_boilerplate[i]
    ]
    if not h1_indices:
        return range(0)
    title_index = max(
        (i for i in h1_indices if 3 * prefix_sums[i] <= prefix_sums[-1]),
        default=h1_indices[0],
    )
    container = blocks[title_index].element.container
    title_index = next(i for i in h1_indices if i >= container.first)
    while (
        container.parent
        and 5 * (prefix_sums[container.after] - prefix_sums[title_index + 1])
        < prefix_sums[-1]
    ):
        container = container.parent
    return range(title_index, container.after)


def _article_level(
    blocks: list[_Block], weights: list[float], block_range: range
) -> int:
    """Return the highest article level covering at least a third of the words in ``block_range``, or 0 if none does."""
    weight_by_level = Counter()
    for i in block_range:
        weight_by_level[blocks[i].element.article] += weights[i]
    return max(
        (
            level
            for level, weight in weight_by_level.items()
            if 3 * weight >= weight_by_level.total()
        ),
        default=0,
    )
