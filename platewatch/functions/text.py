"""Whitespace normalisation and word tokenisation.

Spark's `trim` and `\\s` only handle ASCII whitespace, but scraped text often contains non-breaking
spaces and separators. This module defines whitespace as Unicode whitespace plus U+001C to U+001F.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def normalise_whitespace(text: Column) -> Column:
    """Collapse consecutive whitespace into a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def words(text: Column, min_length: int = 3) -> Column:
    """Extract lowercase words (Unicode letters and marks) of at least `min_length` code points."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"[\p{{L}}\p{{M}}]{{{min_length},}}"), 0
    )
