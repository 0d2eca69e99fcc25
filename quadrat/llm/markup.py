"""Parse possibly malformed HTML into a sequence of tag and text tokens, each categorised for weighting.

A token's category is its zone and role. On a page with article markup, the zones are ``article`` and ``beside``.
Otherwise they are ``core`` (the element with the most body text, plus its continuations) and ``rim`` (the rest).
Boilerplate such as menus, adverts and comments is detected by tag, class or links, and collapsed into a single tag
token with the role ``furniture``.
"""

from __future__ import annotations

import html
import re
import string
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, groupby
from typing import NamedTuple

# HTML tags grouped by parsing behaviour. All other tags are inline.
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p br hr pre blockquote address ul ol li dl dt dd table caption thead tbody tfoot tr th td "
    "figure figcaption details summary hgroup".split()
)
_BOILERPLATE_TAGS = frozenset(
    "head nav aside footer menu dialog button select svg canvas object audio video".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "html head body main article section div center header footer nav aside menu dialog form fieldset".split()
)
_CONTAINER_TAGS = _BLOCK_TAGS - _PROSE_TAGS | {"td", "li"}
# Open blocks that each start tag implicitly closes, in addition to <p> and <head>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead search "
    "foot footer contentinfo copyright side sidebar aside complementary widget related recommended "
    "share sharing social comment comments reply replies discussion "
    "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login".split()
)

_TAG_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_CONTENT_MODIFIER_PATTERN = re.compile(
    r"(?<![^\s_-])(?:has|with|no|tag|category)[_-]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")
_MENU_LINKS = 3
_BYLINE_WORDS = 8
_PARAGRAPH_WORDS = 30


class Token(NamedTuple):
    """A tag or a run of ``count`` words. A tag's ``text`` is None at a block boundary and empty otherwise."""

    zone: str
    role: str
    is_tag: bool
    count: int
    text: str | None


class _Element:
    """An HTML element spanning pieces ``[start, end)``. ``own_words`` counts the body text words directly inside it."""

    def __init__(self, name: str, attributes: str, parent: _Element | None, start: int):
        self.name = name
        self.parent = parent
        self.start = start
        self.end = start + 1
        self.attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        self.block = self if name in _BLOCK_TAGS else parent.block
        self.container = self if name in _CONTAINER_TAGS else parent.container
        self.within = {name} & {"a", "code", "pre", "article", "main"} | (
            parent.within if parent else set()
        )
        self.style = name, self.attributes.get("class")
        self.has_blocks, self.own_words = False, 0

    @property
    def is_article(self) -> bool:
        return (
            self.name == "article" or self.attributes.get("itemprop") == "articleBody"
        )

    @property
    def is_surely_furniture(self) -> bool:
        hidden = "hidden" in self.attributes or _HIDDEN_STYLE_PATTERN.search(
            self.attributes.get("style", "")
        )
        return self.name in _BOILERPLATE_TAGS or bool(hidden)

    @property
    def seems_furniture(self) -> bool:
        if (
            self.name in _HEADING_TAGS
            or self.name in ("html", "body", "main")
            or self.within & {"code", "pre"}
        ):
            return False
        names = " ".join(
            self.attributes.get(key, "") for key in ("class", "id", "role")
        )
        raw_parts = _NAME_PART_PATTERN.findall(_CONTENT_MODIFIER_PATTERN.sub("", names))
        parts = {self.name, *(part.lower().rstrip(string.digits) for part in raw_parts)}
        is_page_header = "header" in parts and not (parts | self.within) & {
            "article",
            "main",
            "post",
            "entry",
        }
        is_reply = self.name == "article" and "article" in self.parent.within
        return (
            is_page_header
            or is_reply
            or self.name == "form"
            or bool(parts & _BOILERPLATE_NAMES)
        )


class _Piece(NamedTuple):
    """A start or end tag of ``element``, or a text node directly inside it."""

    element: _Element
    text: str | None = None
    words: int = 0


class Page:
    """A parsed page. ``article`` is the range of pieces that its markup labels as the article, if any."""

    def __init__(self, source: str):
        self._elements, self._pieces = _parse_html(source)
        self._furniture = self._find_furniture()
        self._mark_menus()
        self._core, core_word_count = self._find_core()
        self.article = self._find_article(core_word_count)

    def tokens(self, use_label: bool = True) -> dict[int, Token]:
        """Return the tokens keyed by piece index. If ``use_label`` is false, treat the page as unlabelled."""
        labelled = use_label and self.article
        region, zones = (
            (self.article, ("beside", "article"))
            if labelled
            else (self._core, ("rim", "core"))
        )
        tokens = {}
        for index, (element, text, word_count) in enumerate(self._pieces):
            zone = zones[index in region]
            tag_text = None if element.block is element else ""
            if self._furniture[index]:
                if not self._furniture[index - 1]:
                    tokens[index] = Token(zone, "furniture", True, 1, tag_text)
            elif text is None:
                role = (
                    "prose"
                    if element.name in _PROSE_TAGS
                    else "container" if element.name in _BLOCK_TAGS else "inline"
                )
                tokens[index] = Token(zone, role, True, 1, tag_text)
            else:
                block_tag = element.block.name
                role = (
                    "heading"
                    if block_tag in _HEADING_TAGS
                    else "prose" if block_tag in _PROSE_TAGS else "loose"
                )
                tokens[index] = Token(
                    zone,
                    "link" if "a" in element.within else role,
                    False,
                    word_count,
                    text,
                )
        return tokens

    def _find_furniture(self) -> bytearray:
        """Return a boilerplate mask over the pieces.

        Suspected boilerplate is kept if it contains the title and substantial text, since it may wrap the whole page.
        """
        cum_words = list(
            accumulate(map(_count_non_link_words, self._pieces), initial=0)
        )
        cum_titles = list(
            accumulate(
                (piece.element.name in ("h1", "main") for piece in self._pieces),
                initial=0,
            )
        )
        boilerplate_mask = bytearray(len(self._pieces))
        for element in self._elements:
            start, end = element.start, element.end
            if boilerplate_mask[start]:
                continue
            word_count = cum_words[end] - cum_words[start]
            has_content = cum_titles[end] > cum_titles[start] and word_count >= min(
                _PARAGRAPH_WORDS, cum_words[-1] / 2
            )
            wraps_page = (
                has_content
                or element.name == "form"
                and word_count == cum_words[-1] >= _PARAGRAPH_WORDS
            )
            if (
                element.is_surely_furniture
                or element.seems_furniture
                and not wraps_page
            ):
                boilerplate_mask[start:end] = b"\x01" * (end - start)
        return boilerplate_mask

    def _mark_menus(self) -> None:
        """Mark link-only blocks as boilerplate if they are outside prose or form a run of several links."""
        visible = [
            (i, piece)
            for i, piece in enumerate(self._pieces)
            if piece.words and not self._furniture[i]
        ]
        blocks = [
            list(block)
            for _, block in groupby(visible, lambda item: item[1].element.block)
        ]
        for is_link_only, run in groupby(
            blocks, lambda block: _is_link_only([piece for _, piece in block])
        ):
            link_items = (
                [item for block in run for item in block] if is_link_only else []
            )
            for index, piece in link_items:
                if (
                    len(link_items) >= _MENU_LINKS
                    or piece.element.block.name not in _PROSE_TAGS
                ):
                    self._furniture[index] = True

    def _find_core(self) -> tuple[range, int]:
        """Return the piece range of the main content and the word count of its top-scoring container.

        Containers are scored by body text length, with a boost for having a title. The range also covers that title
        and any containers that continue the text.
        """
        titles = self._credit_words()
        cum_words = list(accumulate((piece.words for piece in self._pieces), initial=0))
        title_containers = {title.container for title in titles}
        title_ends = [title.end for title in titles]

        def find_preceding_title(element: _Element) -> _Element | None:
            index = bisect_right(title_ends, element.start)
            is_near = (
                index
                and cum_words[element.start] - cum_words[title_ends[index - 1]]
                <= _BYLINE_WORDS
            )
            return titles[index - 1] if is_near else None

        def score_element(element: _Element) -> int:
            return element.own_words * (
                4
                if element in title_containers
                else 2 if find_preceding_title(element) else 1
            )

        core = max(self._elements, key=score_element)
        is_part = core not in title_containers and (
            core.parent in title_containers or core.name == "section" or core.style[1]
        )
        siblings = [
            e
            for e in self._elements
            if e.parent is core.parent and e.style == core.style and e.own_words
        ]
        parts = siblings if is_part and siblings else [core]
        first_element = (
            parts[0]
            if parts[0] in title_containers
            else find_preceding_title(parts[0]) or parts[0]
        )
        return (
            self._continued(range(first_element.start, parts[-1].end), titles),
            core.own_words,
        )

    def _continued(self, core: range, titles: list[_Element]) -> range:
        """Extend the core range over adjacent paragraph containers, regardless of their names and nesting.

        The content starts at its title. Extension stops at another title, another table cell or list item, or a
        container that starts with a few non-prose words, such as a comment byline. Text shorter than a paragraph
        neither extends the range by itself nor stops the scan.
        """
        visible = [
            (i, piece)
            for i, piece in enumerate(self._pieces)
            if i not in core and self._shown_words(i)
        ]
        runs = groupby(
            visible, lambda item: (item[0] < core.start, _find_container(item[1]))
        )
        passages = [
            (is_before, container, [piece for _, piece in run])
            for (is_before, container), run in runs
        ]
        has_title = any(title.start in core for title in titles)
        preceding = [
            passage for passage in reversed(passages) if passage[0] and not has_title
        ]
        start, end = core.start, core.stop
        for side in (preceding, [passage for passage in passages if not passage[0]]):
            word_count = 0
            for is_before, container, pieces in side:
                blocks = [piece.element.block for piece in pieces]
                title = next(
                    (block for block in reversed(blocks) if block.name == "h1"), None
                )
                contains_core = (
                    container.start <= core.start and core.stop <= container.end
                )
                has_byline = (
                    blocks[0].name not in _PROSE_TAGS
                    and pieces[0].words <= _BYLINE_WORDS
                    and not title
                )
                if (
                    not contains_core
                    and (container.name in ("td", "li") or has_byline)
                    or title
                    and not is_before
                ):
                    break
                word_count += sum(
                    piece.words
                    for piece, block in zip(pieces, blocks)
                    if block.name in _PROSE_TAGS
                )
                if word_count >= _PARAGRAPH_WORDS:
                    prose = [block for block in blocks if block.name in _PROSE_TAGS]
                    start = min(start, (title or prose[0]).start)
                    end = max(end, prose[-1].end)
                    word_count = 0
                if title:
                    break
        return range(start, end)

    def _credit_words(self) -> list[_Element]:
        """Populate each container's ``own_words`` and return the titles that are not boilerplate."""
        titles_by_end = {}
        for index, piece in enumerate(self._pieces):
            if piece.words and not self._furniture[index]:
                _find_container(piece).own_words += _count_non_link_words(piece)
                if piece.element.block.name == "h1":
                    titles_by_end[piece.element.block.end] = piece.element.block
        return [titles_by_end[end] for end in sorted(titles_by_end)]

    def _find_article(self, core_word_count: int) -> range | None:
        """Return the piece range of the best article, if any, preferring one with a title and then the longest.

        An untitled article much shorter than the core is treated as a teaser and ignored.
        """
        cum_words = list(
            accumulate(map(self._shown_words, range(len(self._pieces))), initial=0)
        )
        cum_titles = list(
            accumulate(
                (piece.element.name == "h1" for piece in self._pieces), initial=0
            )
        )
        candidates = [
            (
                cum_titles[e.end] > cum_titles[e.start],
                cum_words[e.end] - cum_words[e.start],
                e,
            )
            for e in self._elements
            if e.is_article and not self._furniture[e.start]
        ]
        has_title, word_count, best = max(
            candidates, key=lambda candidate: candidate[:2], default=(False, -1, None)
        )
        return (
            range(best.start, best.end)
            if has_title or 4 * word_count >= core_word_count
            else None
        )

    def _shown_words(self, index: int) -> int:
        return (
            0 if self._furniture[index] else _count_non_link_words(self._pieces[index])
        )


def _find_container(piece: _Piece) -> _Element:
    container = piece.element.container
    # Treat a container with no nested blocks as a paragraph of its parent container.
    return (
        container
        if container.has_blocks or not container.parent
        else container.parent.container
    )


def _count_non_link_words(piece: _Piece) -> int:
    return 0 if "a" in piece.element.within else piece.words


def _is_link_only(block: list[_Piece]) -> bool:
    non_link_texts = [piece.text for piece in block if "a" not in piece.element.within]
    is_heading = block[0].element.block.name in _HEADING_TAGS
    return (
        len(non_link_texts) < len(block)
        and not is_heading
        and not any(map(str.isalnum, "".join(non_link_texts)))
    )


def _parse_html(source: str) -> tuple[list[_Element], list[_Piece]]:
    """Parse HTML into elements and pieces, both in document order. Missing end tags are inferred."""
    root = _Element("html", "", None, 0)
    elements = [root]
    pieces = [_Piece(root)]
    stack = [root]
    open_tag_counts = Counter()

    def close_element(name: str | None) -> None:
        while len(stack) > 1:
            element = stack.pop()
            pieces.append(_Piece(element))
            element.end = len(pieces)
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return

    position = 0
    while position < len(source):
        tag = _TAG_PATTERN.search(source, position)
        if raw := source[position : tag.start() if tag else None]:
            text = (
                html.unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            pieces.append(_Piece(stack[-1], text, len(text.split())))
        position = tag.end() if tag else len(source)
        if not tag or not tag[2]:
            continue
        is_end_tag, name, attributes = tag[1], tag[2].lower(), tag[3]
        if is_end_tag:
            if open_tag_counts[name]:
                close_element(name)
        elif name in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(f"</{name}", re.IGNORECASE).search(source, position)
            position = end_tag.start() if end_tag else len(source)
        else:
            while name in _BLOCK_TAGS and stack[-1].block.name in (
                "p",
                "head",
                *_IMPLIED_END_TAGS.get(name, ()),
            ):
                close_element(stack[-1].block.name)
            element = _Element(name, attributes, stack[-1], len(pieces))
            stack[-1].container.has_blocks |= name in _BLOCK_TAGS
            elements.append(element)
            pieces.append(_Piece(element))
            if name not in _VOID_TAGS and not (
                attributes.endswith("/") and name != "a"
            ):
                stack.append(element)
                open_tag_counts[name] += 1
    close_element(None)
    root.end = len(pieces)
    return elements, pieces
