"""Licence plate patterns, region code extraction and normalisation to a vehicle key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewatch.functions.text import SPACE

UNKNOWN_REGION = "UNK"

# Matches a plate in free text. Before a record delimiter, the prefix may be shorter or longer.
PLATE = rf"[A-Z]{{2,3}}+{SPACE}*+[0-9]{{1,5}}+[A-Z]*+"
DELIMITED_PLATE = rf"[A-Z]{{1,4}}+{SPACE}*+[0-9]{{1,5}}+[A-Z]*+"


def extract_region_code(plate: Column) -> Column:
    """Return up to three leading ASCII letters of the plate in upper case, or `UNK` if none."""
    prefix = F.regexp_extract(F.upper(plate), rf"\A{SPACE}*+([A-Z]{{1,3}})", 1)
    return F.when(prefix == "", UNKNOWN_REGION).otherwise(prefix)


def vehicle_of(plate: Column) -> Column:
    """Normalise a plate to a vehicle key by keeping only ASCII letters and digits, in upper case."""
    return F.upper(F.regexp_replace(plate, r"\P{Alnum}", ""))


def extract_plates(text: Column) -> Column:
    """Extract all plates mentioned in the text without normalising them."""
    return F.regexp_extract_all(text, F.lit(PLATE), 0)
