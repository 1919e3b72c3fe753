"""Parse an HTML page into a flat list of text blocks."""

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

BLOCKS_TYPE = (
    "array<struct<text: string, words: int, link_density: double, heading: int, article: int,"
    " furniture: int, from_article: int>>"
)

# Inline elements don't break a block, void ones have no content, and hidden ones show no body text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr"
    " picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea"
    " title video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags and class/id/role keywords that identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright disclaimer discussion disqus foot footer gdpr login masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination popup promo related replies reply responses"
    " share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
_MAIN_WORDS = frozenset("content main".split())
_BODY_WORDS = (
    _ARTICLE_WORDS | _MAIN_WORDS | set("area blog body container text wrapper".split())
)
_MODIFIER_WORDS = frozenset("has is no with without category tag".split())

# A site name can also be an `h1`, but its accompanying text is at most this many words.
_MASTHEAD_WORDS = 50

_PAGE_TAGS = ("", "html", "body")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_MARKUP_START = re.compile(r"<[A-Za-z!/?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A run of text uninterrupted by block-level elements.

    `article` is 2 inside an article, 1 elsewhere in the main content area, and 0 otherwise.
    `from_article` is how far that is below the page's highest level. `furniture` flags boilerplate.
    """

    text: str
    words: int
    link_density: float
    heading: int
    article: int
    furniture: int
    from_article: int = 0


class _ElementContext(NamedTuple):
    """An open element and the text properties derived from it and its ancestors."""

    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: bool = False
    article: int = 0
    furniture: bool = False
    only_form: bool = False
    first_block: int = 0


def flatten(html: str) -> list[Block]:
    """Return the page's non-empty text blocks in document order, matching `BLOCKS_TYPE`."""
    parser = _BlockParser()
    # HTMLParser would treat `<![` as the start of a marked section, which only exists in XML.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    blocks = parser.blocks
    max_level = max(
        (block.article for block in blocks if not block.furniture), default=0
    )
    if not max_level:
        for i in _infer_main_area(blocks, parser.titled):
            blocks[i], max_level = blocks[i]._replace(article=1), 1
    return [
        block._replace(from_article=max(max_level - block.article, 0))
        for block in blocks
    ]


def _infer_main_area(blocks: list[Block], titled_ranges: list[range]) -> range:
    """Infer an unmarked main area: an element that starts with a heading and has much of the prose."""
    prose_word_counts = (
        0 if block.furniture else block.words * (1 - block.link_density)
        for block in blocks
    )
    prefix_sums = list(accumulate(prose_word_counts, initial=0))
    words_by_area = {
        area: prefix_sums[area.stop] - prefix_sums[area.start + 1]
        for area in titled_ranges
        if area and blocks[area.start].heading
    }
    largest_area = max(words_by_area, key=words_by_area.get, default=range(0))
    return (
        largest_area
        if words_by_area.get(largest_area, 0)
        > min(prefix_sums[-1] / 3, _MASTHEAD_WORDS)
        else range(0)
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # Block index range of each element that directly contains an `h1`.
        self.titled: list[range] = []
        self._title_depths: set[int] = set()
        self._open = [_ElementContext()]
        self._open_tags = Counter()
        self._block_depths = [0]
        self._parts: list[tuple[str, _ElementContext]] = []
        self._after_break = False

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
        elif _is_block(tag):
            self._end_block()
            implied_end_tags = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while (
                parent_tag := self._open[self._block_depths[-1]].tag
            ) in implied_end_tags:
                self._close(parent_tag)
            if tag == "h1" and parent_tag not in _PAGE_TAGS:
                self._title_depths.add(self._block_depths[-1])
        elif tag == "a":
            self._close(tag)
        if tag not in _VOID_TAGS:
            if _is_block(tag):
                self._block_depths.append(len(self._open))
            self._open.append(
                _build_element_context(
                    self._open[-1], tag, dict(attrs), len(self.blocks)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID_TAGS:
            if _is_block(tag):
                self._end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append((data, self._open[-1]))
            self._after_break &= data.isspace()

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        words = "".join(text for text, _ in parts).split()
        if words:
            part_lengths = [(len(text.strip()), context) for text, context in parts]
            link_chars = sum(length for length, context in part_lengths if context.link)
            _, context = max(part_lengths)
            features = int(context.heading), context.article, int(context.furniture)
            link_density = link_chars / sum(length for length, _ in part_lengths)
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, *features)
            )

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self.handle_data(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(target_count, 0):
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if len(self._open) in self._title_depths:
                self._title_depths.remove(len(self._open))
                self.titled.append(range(element.first_block, len(self.blocks)))
            if self._block_depths[-1] == len(self._open):
                self._block_depths.pop()


def _is_block(tag: str) -> bool:
    return tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS


def _build_element_context(
    parent: _ElementContext, tag: str, attrs: dict[str, str | None], first_block: int
) -> _ElementContext:
    tokenized_names = _split_names(attrs) if attrs and tag not in _PAGE_TAGS else []
    keywords = set().union(*tokenized_names)
    # `post-body` marks an article, but `post-tags` doesn't.
    body_keywords = set().union(*filter(_BODY_WORDS.issuperset, tokenized_names))
    is_article = tag == "article" or not body_keywords.isdisjoint(_ARTICLE_WORDS)
    is_main = tag == "main" or not body_keywords.isdisjoint(_MAIN_WORDS)
    is_site_header = (
        parent.article < 2
        and not is_article
        and (tag == "header" or "header" in keywords)
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or is_site_header
        or bool(keywords & _BOILERPLATE_WORDS)
    )
    # Some sites wrap the whole page in a form, or name a wrapper after its sidebar.
    resets_boilerplate = tag == "main" or (parent.only_form and (is_article or is_main))
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style") or "")
    )
    return _ElementContext(
        tag,
        unseen=parent.unseen or tag in _HIDDEN_TAGS or is_hidden,
        link=parent.link or (tag == "a" and "href" in attrs),
        heading=tag in _HEADINGS or (parent.heading and tag in _INLINE_TAGS),
        article=max(parent.article, 2 * is_article, int(is_main)),
        furniture=is_boilerplate or (parent.furniture and not resets_boilerplate),
        only_form=(
            not parent.furniture
            if tag == "form"
            else parent.only_form and not is_boilerplate
        ),
        first_block=first_block,
    )


def _split_names(attrs: dict[str, str | None]) -> list[list[str]]:
    """Tokenize each class, id, role and itemprop name, skipping modifiers such as `has-sidebar`."""
    names = " ".join(
        attrs.get(key) or "" for key in ("class", "id", "role", "itemprop")
    ).split()
    tokenized_names = (
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    )
    return list(filter(_MODIFIER_WORDS.isdisjoint, tokenized_names))
