"""Text normalization and parsing expressions. These only derive values; stored text is never modified."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\n"
UNKNOWN_MANUFACTURER = "unknown"


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(text, F.lit(WHITESPACE))


def wording(text: Column) -> Column:
    """Remove whitespace and lowercase ASCII letters so comparisons ignore cosmetic edits."""
    return F.translate(
        text, string.ascii_uppercase + WHITESPACE, string.ascii_lowercase
    )


def normalize_name(name: Column) -> Column:
    """Trim spaces and lowercase a name, returning null if the result is empty."""
    trimmed = F.trim(name)
    return F.when(trimmed != "", F.lower(trimmed))


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces into a single space."""
    return F.regexp_replace(text, " {2,}", " ")


def manufacturer_or_unknown(manufacturer: Column | str = "car_manufacturer") -> Column:
    """Return the grouping key for reports: the unmodified manufacturer, or 'unknown' if null."""
    return F.coalesce(manufacturer, F.lit(UNKNOWN_MANUFACTURER)).alias("maker")


def parse_id(text: Column) -> Column:
    """Parse a signed 64-bit decimal integer, ignoring surrounding whitespace. Return null for invalid input."""
    trimmed = strip_whitespace(text)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("bigint"))


def host_name(url: Column) -> Column:
    """Extract the lowercase hostname from a URL, or return null if the input is not a URL."""
    return normalize_name(
        F.regexp_extract(url, r"\A[A-Za-z]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
