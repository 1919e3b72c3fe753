"""A small labelled dataset of synthetic pages, for users without their own training data.

The classifier ignores the words themselves, so the text is filler. Pages vary in the features it
does use: length, links, and whether sections have semantic tags, id/class names or neither.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Each markup variant maps page sections to start tags. Unlisted sections default to a plain `div`.
_SEMANTIC_MARKUP = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "advert": "div class=ad",
    "notice": "div class=cookie-notice",
    "comments": "section id=comments",
}
_ID_CLASS_MARKUP = {
    "header": "div id=header",
    "menu": "div class=menu",
    "sidebar": "div class=sidebar",
    "footer": "div id=footer",
    "advert": "div class=sponsored",
    "comments": "div class=comments",
}
_MARKUP_VARIANTS = (
    _SEMANTIC_MARKUP | {"article": "article"},
    _ID_CLASS_MARKUP | {"article": "div id=content"},
    _SEMANTIC_MARKUP,
    {"article": "article"},
    {},
)


def generate_example_pages(
    spark: SparkSession, num_pages: int = 200, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with their `html` and expected `main_text`."""
    rng = Random(seed)
    pages = [
        _PageBuilder(rng, _MARKUP_VARIANTS[i % len(_MARKUP_VARIANTS)])
        for i in range(num_pages)
    ]
    rows = [
        {"html": page.html(), "main_text": "\n\n".join(page.main_blocks)}
        for page in pages
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


class _PageBuilder:
    def __init__(self, rng: Random, section_tags: dict[str, str]):
        self.main_blocks: list[str] = []
        self._random, self._marking = rng, section_tags

    def html(self) -> str:
        top = [
            self._part("header", self._filler(1, 6)),
            self._part("menu", self._links(1, 3)),
        ]
        bottom = [
            self._part("sidebar", f"<h3>{self._filler(1, 3)}</h3>{self._links(3, 12)}")
        ]
        # Long boilerplate is only distinguishable from the article if markup identifies one of them.
        if self._marking:
            top += [self._part("notice", self._filler(8, 90)), self._advert()]
            comments = "".join(
                f"<p>{self._filler(3, 150)}</p>" for _ in self._times(0, 4)
            )
            bottom.append(self._part("comments", comments))
            self._random.shuffle(top)
            self._random.shuffle(bottom)
        article = self._part("article", self._article())
        footer = self._part("footer", self._links(1, 2) + self._filler(3, 14))
        return f"<html><body>{''.join([*top, article, *bottom, footer])}</body></html>"

    def _article(self) -> str:
        parts = [self._main(self._random.choice(["h1", "h2", "h2"]), 1, 14)]
        for _ in self._times(1, 12):
            block_type = self._random.choices(range(6), weights=[12, 4, 2, 1, 1, 1])[0]
            if block_type == 1:
                parts.append(self._main("p", 1, 12))
            elif block_type == 2:
                parts += [self._main("h2", 1, 8), self._main("p", 15, 90)]
            elif block_type == 3:
                parts += [
                    "<ul>",
                    *(self._main("li", 2, 14) for _ in self._times(2, 4)),
                    "</ul>",
                ]
            elif block_type == 4 and "advert" in self._marking:
                parts.append(self._advert())
            elif block_type == 5 and "article" in self._marking:
                parts += [
                    self._main("p", 15, 60),
                    self._main("p", 2, 9, linked_share=1.0),
                ]
                parts.append(self._main("p", 15, 60))
            else:
                parts.append(
                    self._main("p", 12, 140, self._random.choice([0, 0, 0.1, 0.3]))
                )
        if self._random.random() < 0.3:
            parts.append(self._links(1, 8))
        return "".join(parts)

    def _main(
        self, tag: str, min_words: int, max_words: int, linked_share: float = 0.0
    ) -> str:
        words = ["story"] * self._random.randint(min_words, max_words)
        self.main_blocks.append(" ".join(words))
        num_linked = round(linked_share * len(words))
        return f"<{tag}><a href=x>{' '.join(words[:num_linked])}</a> {' '.join(words[num_linked:])}</{tag}>"

    def _part(self, section: str, inner_html: str) -> str:
        start_tag = self._marking.get(section, "div")
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _advert(self) -> str:
        template = self._random.choice(["{}", "<a href=x>{}</a>"])
        return self._part("advert", template.format(self._filler(3, 30)))

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li><a href=x>{self._filler(min_words, max_words)}</a></li>"
            for _ in self._times(3, 6)
        )
        return f"<ul>{''.join(items)}</ul>"

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join("other" for _ in self._times(min_words, max_words))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))
