"""Parse an HTML page into text blocks and scored containers, each covering a contiguous range of blocks.

Boilerplate is removed: elements whose tag, role or class marks them as navigation, ads, forms, comments or similar,
articles nested after an article's body text (the HTML convention for comments), and unmarked lists of links.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate, compress
from typing import NamedTuple

import xxhash

# HTML tag categories.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = set("article center div form main section td".split())
_LANDMARK_TAGS = set("article h1 main".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_TEXT_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords matched against roles, classes and ids.
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer "
    "gdpr header login masthead menu modal nav navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_WORDS = set("article content entry main post story".split())
_STATE_WORDS = set("category has no tag with without".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_SUFFIX = re.compile(
    r"(?:area|bar|block|box|form|links|list|slot|unit|wrap|wrapper)$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Fraction of a container's text score that propagates to its parent container.
_DECAY = 0.6
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7


class Outline(NamedTuple):
    """A page's text blocks, its top-scoring container's path, and the block range of the top container for each path.

    A path is a hash of the tags, ids and classes from the root to a container, with numbers masked and sibling
    positions ignored.
    """

    blocks: list[str]
    best_path: int | None
    runs: dict[int, tuple[int, int]]


@dataclass(eq=False, slots=True)
class _Box:
    """A block-level element.

    ``furniture`` and ``content`` point to the nearest ancestor-or-self marked as boilerplate and content, respectively.
    """

    tag: str
    label: str = ""
    parent: "_Box | None" = None
    path: int = 0
    depth: int = 0
    first: int = 0
    end: int = 0
    furniture: "_Box | None" = None
    content: "_Box | None" = None
    beside_title: bool = False
    is_menu: bool = False
    links: int = 0
    link_chars: int = 0
    title_chars: int = 0
    chars: int = 0
    prose: float = 0.0
    nested_prose: float = 0.0

    def score(self) -> tuple[bool, float]:
        """Return a sort key: whether this is marked up as an article with a title and body, then its text score.

        Text is weighted higher if it is marked up as content or is next to the title.
        """
        is_article = self.tag == "article" or self.content is self and self.beside_title
        weight = 3 if is_article else 1.5 if self.content is self else 1
        is_self_contained = self.tag == "article" or self.prose > self.nested_prose
        is_explicit_article = (
            is_article and is_self_contained and 0 < self.title_chars < self.chars
        )
        return (
            is_explicit_article,
            weight * (self.prose + self.nested_prose) + self.beside_title * self.prose,
        )


class _ElementFlags(NamedTuple):
    furniture: bool = False
    content: bool = False


class _Block(NamedTuple):
    text: str
    link_chars: int
    box: _Box


def parse_outline(html: str) -> Outline:
    """Parse possibly malformed HTML and score each container by its text, discounting deeply nested text."""
    boxes, blocks = _OutlineParser().parse(html)
    allowed_wrappers = {None, *_find_boilerplate_false_positives(boxes, blocks)}
    for text, link_chars, box in blocks:
        if box.furniture in allowed_wrappers:
            box.chars += len(text)
            box.link_chars += link_chars
            box.title_chars += len(text) if box.tag == "h1" else 0
            box.prose += max(1, len(text) - link_chars)
    _propagate_text_counts(boxes)
    for box in boxes[1:]:
        box.is_menu |= box.parent.is_menu

    keep_mask = [
        block.box.furniture in allowed_wrappers and not block.box.is_menu
        for block in blocks
    ]
    offsets = list(accumulate(keep_mask, initial=0))
    containers = [
        box
        for box in boxes
        if box.tag in _CONTAINER_TAGS
        and box.furniture in allowed_wrappers
        and not box.is_menu
    ]
    ranked = sorted([boxes[0], *reversed(containers)], key=_Box.score)
    blocks = list(compress(blocks, keep_mask))
    return Outline(
        [block.text for block in blocks],
        ranked[-1].path if ranked[-1].chars else None,
        {
            box.path: _get_block_range(
                box, blocks, offsets[box.first], offsets[box.end]
            )
            for box in ranked
        },
    )


def _get_block_range(
    box: _Box, blocks: list[_Block], start: int, end: int
) -> tuple[int, int]:
    """Return the start and length of a container's blocks, including the preceding title if it has no heading."""
    if (
        0 < start < end
        and not box.title_chars
        and blocks[start].box.tag not in _HEADING_TAGS
    ):
        prev = blocks[start - 1].box
        title_parent = (
            prev.parent.parent
            if prev.tag == "h1" and "header" in prev.parent.label
            else prev.parent
        )
        if prev.tag == "h1" and title_parent is box.parent:
            start -= 1
    return start, end - start


def _find_boilerplate_false_positives(
    boxes: list[_Box], blocks: list[_Block]
) -> list[_Box]:
    """Find article wrappers misclassified as boilerplate, such as a page-wide form or a ``sidebar-layout``.

    A wrapper qualifies if it contains ``main`` or titled content and its text is longer than the non-boilerplate text
    outside it. If there is no content or title outside, it only needs to contain a landmark and most of the text.
    """
    if any(box.tag == "h1" and box.content and box.furniture is None for box in boxes):
        return []
    char_counts = Counter()
    for text, _, box in blocks:
        char_counts[box.furniture] += len(text)
    has_content_outside = any(
        box.furniture is None and (box.content or box.tag == "h1")
        for _, _, box in blocks
    )
    candidates = [
        box.content.furniture
        for box in boxes
        if box.tag in ("h1", "main") and box.content
    ]
    if not has_content_outside and not any(candidates):
        min_chars = char_counts.total() / 2
        candidates = [
            box.furniture
            for box in boxes
            if box.tag in _LANDMARK_TAGS and char_counts[box.furniture] >= min_chars
        ]
    wrapper, wrappers = (
        max(filter(None, candidates), key=char_counts.__getitem__, default=None),
        [],
    )
    if char_counts[wrapper] > char_counts[None]:
        while wrapper:
            wrappers.append(wrapper)
            wrapper = wrapper.parent.furniture
    return (
        wrappers if all(wrapper.tag in _CONTAINER_TAGS for wrapper in wrappers) else []
    )


def _propagate_text_counts(boxes: list[_Box]) -> None:
    """Roll up each box's text counts into its parent, skipping menus.

    Sibling sections and link-free siblings that share a label are treated as parts of one text, so they count toward
    the parent's own text score without decay.
    """
    sibling_counts = Counter(
        (box.parent, box.label)
        for box in boxes
        if box.label != box.tag or box.tag == "section"
    )
    for box in reversed(boxes[1:]):
        is_link_dense = (
            box.links >= _MENU_LINKS and box.link_chars > _MENU_LINK_SHARE * box.chars
        )
        box.is_menu = (
            is_link_dense
            and box.tag not in _LANDMARK_TAGS
            and not (box.tag == "p" and box.content)
        )
        if box.chars and not box.is_menu:
            parent = box.parent
            is_section = sibling_counts[box.parent, box.label] > 1 and (
                box.tag == "section" or not box.links
            )
            parent.links += box.links
            parent.link_chars += box.link_chars
            parent.title_chars += box.title_chars
            parent.chars += box.chars
            if box.tag in _CONTAINER_TAGS and not is_section:
                parent.nested_prose += _DECAY * (box.prose + box.nested_prose)
            else:
                parent.prose += box.prose
                parent.nested_prose += box.nested_prose
            parent.beside_title |= (
                box.tag == "h1" or box.beside_title and box.tag not in _CONTAINER_TAGS
            )


class _OutlineParser(HTMLParser):
    """Collects boxes and text blocks, closing open elements where a browser would."""

    def __init__(self):
        super().__init__()
        self.box = _Box("body")
        self.boxes, self.blocks = [self.box], []
        # Stack of open elements as (tag, is_hidden, in_link).
        self.open = [("body", False, False)]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.article_has_prose = False
        self.pieces, self.link_chars = [], 0

    def parse(self, html: str) -> tuple[list[_Box], list[_Block]]:
        # Match browsers: treat marked sections as comments and drop a truncated tag at the end of the input.
        last_tag_end = html.rfind(">") + 1
        self.feed(html[:last_tag_end].replace("<![", "<! ["))
        self.feed(
            re.split(r"<[A-Za-z/!?]", html[last_tag_end:], maxsplit=1)[0] + "<!-- -->"
        )
        self._end_until(1)
        self._end_block()
        self.box.end = len(self.blocks)
        return self.boxes, self.blocks

    def updatepos(self, start: int, end: int) -> int:
        """Disable line number tracking."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self.box.tag == "p" or self.box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self.box.tag)
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = {name: value or "" for name, value in attrs}
        flags = _classify_element(tag, attributes)
        _, is_hidden, in_link = self.open[-1]
        is_hidden = is_hidden or tag in _SKIPPED_TAGS or _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self._start_box(tag, attributes, flags)
        elif flags.furniture and not (self.depths["pre"] or self.depths["code"]):
            is_hidden = True
        is_link = tag == "a" and "href" in attributes
        self.box.links += is_link
        self.depths[tag].append(len(self.open))
        self.open.append((tag, is_hidden, in_link or is_link))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if (depths := self.depths[tag]) and (
            depths[-1] > self.box.depth or tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS
        ):
            self._end_until(depths[-1])

    def handle_data(self, data: str) -> None:
        _, is_hidden, in_link = self.open[-1]
        if not is_hidden:
            self.pieces.append(data)
            self.link_chars += len(" ".join(data.split())) if in_link else 0

    def _start_box(self, tag: str, attrs: dict[str, str], flags: _ElementFlags) -> None:
        parent = self.box
        label = ".".join(
            [
                tag + "#" + attrs["id"] if "id" in attrs else tag,
                *sorted(attrs.get("class", "").split()),
            ]
        )
        normalized_label = re.sub(
            r"\d+", "0", re.sub(r"\.(?:category|tag)-[^.]*", "", label)
        )
        path = xxhash.xxh3_64_intdigest(normalized_label.encode(), parent.path) >> 1
        self.box = box = _Box(
            tag, label, parent, path, len(self.open), len(self.blocks)
        )
        in_article = bool(self.depths["article"])
        self.article_has_prose &= in_article
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or flags.furniture
            or tag == "article"
            and self.article_has_prose
        )
        box.furniture = box if is_boilerplate else parent.furniture
        box.content = (
            box if tag in ("article", "main") or flags.content else parent.content
        )
        # A title in the article's own header is content, not boilerplate.
        if (
            tag in ("h1", "h2")
            and (header := box.furniture)
            and "header" in header.label
        ):
            if in_article or tag == "h1" and header.parent.content is header.parent:
                box.furniture = header.parent.furniture
        self.boxes.append(box)

    def _end_until(self, depth: int) -> None:
        while len(self.open) > depth:
            tag, _, _ = self.open.pop()
            self.depths[tag].pop()
            if tag in _BLOCK_TAGS:
                self._end_block()
                self.box.end, self.box = len(self.blocks), self.box.parent

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(_Block(text, self.link_chars, self.box))
                self.article_has_prose |= self.box.tag not in _HEADING_TAGS
            self.pieces, self.link_chars = [], 0


def _classify_element(tag: str, attrs: dict[str, str]) -> _ElementFlags:
    """Flag an element as boilerplate or content based on its class, role, itemprop and id.

    Long ids and heading ids are ignored because they are anchors generated from the element's text.
    """
    if tag in _HEADING_TAGS or not attrs.keys() & {"class", "role", "itemprop", "id"}:
        return _ElementFlags()
    names = [
        _NAME_WORD.findall(name)
        for key in ("class", "role", "itemprop")
        for name in attrs.get(key, "").split()
    ]
    if len(id_words := _NAME_WORD.findall(attrs.get("id", ""))) <= (
        1 if tag == "section" else 3
    ):
        names.append(id_words)
    stems = [
        _extract_stems(name)
        for name in names
        if name and name[0].lower() not in _STATE_WORDS
    ]
    non_boilerplate = [words for words in stems if words.isdisjoint(_BOILERPLATE_WORDS)]
    return _ElementFlags(
        furniture=len(non_boilerplate) < len(stems),
        content=any(words & _CONTENT_WORDS for words in non_boilerplate),
    )


def _extract_stems(words: list[str]) -> set[str]:
    """Return the lowercased words with and without layout suffixes, such as ``list`` in ``commentlist``."""
    return {
        form
        for word in map(str.lower, words)
        for form in (word, _LAYOUT_SUFFIX.sub("", word))
    }


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_style = "style" in attrs and bool(_HIDDEN_STYLE.search(attrs["style"]))
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
