"""HTML parsing, the only extraction step that runs in Python.

Nested tags require a stack and entity decoding requires the HTML5 entity table; Spark's built-in
expressions provide neither. Pages are sent to Python once, in Arrow batches, and all record
matching runs in the JVM.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that may contain a record, and HTML void elements, which cannot have content.
_RECORD_TAGS = frozenset({"div", "p", "span"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ASCII_SPACE = " \t\n\f\r"

# Pages use several times more memory as Python objects, so flush results after this much HTML.
_MAX_BATCH_CHARS = 1 << 20

# An unquoted attribute value consumes a trailing slash, so that slash doesn't self-close the tag.
_ATTRIBUTES = r"""(?:[^>=/]++|/(?!>)|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""

# Every alternative can match to the end of the page, which prevents quadratic scanning.
# CDATA sections are dropped entirely, like comments.
_MARKUP = re.compile(
    rf"""(<(?:
          (script|style)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\s*\2\s*>|\Z)
        | (/?[a-z][^\s/>]*+){_ATTRIBUTES}(/?)>?
        | !--.*?(?:--\s*>|\Z)
        | !\[CDATA\[.*?(?:\]\]>|\Z)
        | [!?/][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RECORD_TAG = re.compile(r"<(?:div|p|span)[\s/>]", re.IGNORECASE)
_CONTEXT_TAG = re.compile(r"<(?:pre|textarea|template)", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")


def _tokenize_markup(
    markup: str,
) -> tuple[list[str], list[str | None], list[str | None]]:
    """Split HTML into text nodes and the tag names and self-closing slashes between them, if any."""
    parts = _MARKUP.split(markup)
    nodes = parts[::5]
    tags = parts[3::5]
    slashes = parts[4::5]
    if tags and tags[-1] and not parts[-5].endswith(">"):
        # Treat a truncated tag at the end of the page as text.
        nodes[-2:] = [nodes[-2] + parts[-5]]
        del tags[-1], slashes[-1]
    return nodes, tags, slashes


def _node_text(node: str, verbatim: bool = False) -> str:
    if "&" in node:
        try:
            node = unescape(node)
        except ValueError:
            # int() rejects thousands of digits. Truncate to eight, which is still out of range.
            node = unescape(_LONG_NUMBER.sub(r"\1", node))
    if verbatim or not node or node.strip(_ASCII_SPACE):
        return node
    return "\n" if "\n" in node else " "


def read_text(markup: str) -> str:
    """Extract only the visible text. Most pages need no nesting checks, which halves the work."""
    if _CONTEXT_TAG.search(markup):
        return parse_markup(markup)[0]
    return "".join(map(_node_text, filter(None, _tokenize_markup(markup)[0])))


def parse_markup(markup: str) -> tuple[str, list[str]]:
    """Return the visible text and the text of each div, p and span with a single text node.

    The node may be nested in a chain of single-child elements. Tags nest as written: an end tag
    closes every element opened since its start tag, and unmatched end tags are ignored.
    """
    text_parts, elements = [], []
    stack = [""]
    open_count = defaultdict(int, {"": 1})
    # The elements in `stack[chain_start:]` form a single-child chain that ends in `leaf_text`.
    chain_start, leaf_text = 1, None

    # The end of the page acts as the end tag of an unnamed root element.
    for text, tag, self_closing in zip_longest(
        *_tokenize_markup(markup), fillvalue="/"
    ):
        if text and not open_count["template"]:
            text = _node_text(text, open_count["pre"] + open_count["textarea"] > 0)
            text_parts.append(text)
            if leaf_text is not None:
                chain_start = len(stack)
            leaf_text = text

        name = tag.lower() if tag else None
        if name and name[0] == "/":
            name = name[1:]
            while open_count[name]:
                closed_tag = stack.pop()
                open_count[closed_tag] -= 1
                if leaf_text is None or len(stack) < chain_start:
                    chain_start = len(stack)
                elif closed_tag in _RECORD_TAGS:
                    elements.append(leaf_text)
                if closed_tag == name:
                    break
        elif name and name not in _VOID_TAGS and not self_closing:
            if leaf_text is not None:
                chain_start, leaf_text = len(stack), None
            stack.append(name)
            open_count[name] += 1
        else:
            chain_start, leaf_text = len(stack), None
    return "".join(text_parts), elements


def _parse_html(html: str | None, with_elements: bool) -> tuple:
    if html is None:
        return None, [], []
    text, elements = parse_markup(html) if with_elements else (read_text(html), None)
    return text, elements, parse_markup(text)[1] if _RECORD_TAG.search(text) else []


def _parse_in_batches(pages: pa.Array, with_elements: bool) -> Iterator[list[tuple]]:
    """Parse pages one at a time and yield the results in batches of bounded size."""
    batch, batch_chars = [], 0
    for page in pages:
        html = page.as_py()
        batch.append(_parse_html(html, with_elements))
        batch_chars += len(html or "")
        if batch_chars >= _MAX_BATCH_CHARS:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def parse_page(html: Column, with_elements: bool = False) -> Column:
    """Parse an HTML column into a struct. Never fails on malformed input.

    * `text`: the page with markup removed and entities decoded; null if `html` is null.
    * `elements` (if `with_elements`): the text of each div, p and span with a single text node.
    * `escaped_elements`: like `elements`, but extracted by parsing `text` as HTML again.
    """
    list_type = pa.list_(pa.string())
    result_type = pa.struct(
        {"text": pa.string(), "elements": list_type, "escaped_elements": list_type}
    )

    @F.arrow_udf("text string, elements array<string>, escaped_elements array<string>")
    def parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for parsed_batch in _parse_in_batches(pages, with_elements):
                yield pa.array(parsed_batch, result_type)

    return parse_pages(F.make_valid_utf8(html))


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
