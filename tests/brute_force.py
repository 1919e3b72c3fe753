"""Brute-force reference implementation of page extraction, using a DOM tree and Python regexes."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from html.parser import HTMLParser

PLATE_PATTERN = r"[A-Z]{2,3}\s*[0-9]{1,5}[A-Z]*"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"\s+[0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + TIME_PATTERN
ANY_TIMESTAMP_PATTERN = rf"(?:{DATE_PATTERN}|[0-9]{{2}}(?P<mark>[./-])[0-9]{{2}}(?P=mark)[0-9]{{4}})(?:{TIME_PATTERN})?"


@dataclass
class Element:
    tag: str
    children: list = field(default_factory=list)

    def text(self, preserve_whitespace: bool = False) -> str:
        if self.tag in ("script", "style", "template"):
            return ""
        preserve_whitespace |= self.tag in ("pre", "textarea")
        parts = []
        for child in self.children:
            if isinstance(child, Element):
                parts.append(child.text(preserve_whitespace))
            elif preserve_whitespace or child.strip(" \t\n\f\r"):
                parts.append(child)
            else:
                parts.append("\n" if "\n" in child else " ")
        return "".join(parts)

    def sole_text(self) -> str | None:
        if len(self.children) != 1 or not self.text():
            return None
        child = self.children[0]
        return child.sole_text() if isinstance(child, Element) else child

    def descendants(self) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element) and child.tag != "template":
                yield child
                yield from child.descendants()


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("document")]

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in ("br", "hr", "img", "meta"):
            self.path.append(self.path[-1].children[-1])

    def handle_startendtag(self, tag, attrs):
        self.path[-1].children.append(Element(tag))

    def handle_endtag(self, tag):
        self.in_text = False
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        siblings = self.path[-1].children
        if siblings and isinstance(siblings[-1], str) and self.in_text:
            data = siblings.pop() + data
        siblings.append(data)
        self.in_text = True

    def handle_comment(self, data):
        self.handle_startendtag("comment", [])

    handle_decl = unknown_decl = handle_comment


def parse_html(html: str) -> Element:
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


def extract_element_texts(html: str) -> list[str]:
    containers = (
        node
        for node in parse_html(html).descendants()
        if node.tag in ("div", "p", "span")
    )
    return [text for text in map(Element.sole_text, containers) if text]


def extract_delimited(
    text: str, timestamp_pattern: str = TIMESTAMP_PATTERN
) -> list[tuple]:
    plate_pattern = PLATE_PATTERN.replace("2,3", "1,4")
    pattern = rf"(?P<plate>{plate_pattern})\s*[·•]\s*(?P<time>{timestamp_pattern})\s*(?P<body>[^\n]+)"
    raw_records = (
        match.group("plate", "time", "body") for match in re.finditer(pattern, text)
    )
    return _build_records(raw_records, _split_at_space)


def extract_by_proximity(text: str) -> list[tuple]:
    raw_records = (
        (
            plate_match[0],
            time_match[0],
            text[time_match.end() :].partition("\n")[0][:500],
        )
        for plate_match in re.finditer(PLATE_PATTERN, text)
        if (
            time_match := re.compile(TIMESTAMP_PATTERN).search(
                text, plate_match.end(), plate_match.end() + 200
            )
        )
    )
    return _build_records(raw_records, _split_words)


def elements(markup: str) -> list[tuple]:
    candidates = [
        text for text in extract_element_texts(markup) if re.search(PLATE_PATTERN, text)
    ]
    raw_records = (
        (re.search(PLATE_PATTERN, text)[0], time_match[0], text[time_match.end() :])
        for text in candidates[:50]
        if (time_match := re.search(TIMESTAMP_PATTERN, text))
    )
    return _build_records(raw_records, _split_words)


def extract_with_all_strategies(html: str | None) -> list[list[tuple]]:
    text = parse_html(html or "").text()
    return [extract_delimited(text), extract_by_proximity(text), elements(text)]


def extract_comments(html: str | None) -> tuple[int | None, list[tuple]]:
    """Return the first successful strategy and its (plate, time, author, comment) records."""
    results = enumerate(extract_with_all_strategies(html), start=1)
    return next(
        ((strategy, records) for strategy, records in results if records), (None, [])
    )


def extract_valid_records(html: str | None) -> list[tuple]:
    """Return (pos, plate, region, time, comment, author) for records that pass report validation."""
    return [
        (pos, plate, re.match("[A-Z]{1,3}", plate)[0], time, comment, author)
        for pos, (plate, time, author, comment) in enumerate(extract_comments(html)[1])
        if len(plate) <= 20 and "\0" not in author + comment
    ]


def _build_records(raw_records, split_body) -> list[tuple]:
    parsed = (
        (plate, _parse_timestamp(time), *split_body(body))
        for plate, time, body in raw_records
    )
    return [
        (plate, time, author[:255], comment[:1000])
        for plate, time, author, comment in parsed
        if time
    ]


def _parse_timestamp(text: str) -> datetime | None:
    fields = re.findall("[0-9]+", text)
    if len(fields[0]) == 2:
        fields[:3] = reversed(fields[:3])
    try:
        return datetime(*map(int, fields))
    except ValueError:
        return None


def _split_at_space(body: str) -> tuple[str, str]:
    author, separator, comment = body.strip().partition(" ")
    return author, comment if separator else author


def _split_words(body: str) -> tuple[str, str]:
    author, *comment_words = body.split() or ["Anonymous"]
    return author, " ".join(comment_words)
