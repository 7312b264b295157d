"""Expressions that parse and classify search service responses from ``blocks`` and ``error_message``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsledger.functions.text import strip_whitespace

# Markers of a response that contains no news, matched as case-sensitive substrings.
NO_NEWS_MARKER = "No new updates found"
ERROR_MARKER = "Error:"
# Legacy runs stored this value as news when the service returned no text.
PLACEHOLDER = "No response from search service"

UPDATE = "update"

TextSelector = Callable[[], Column]


def block_values(field: str) -> Column:
    """Return the non-null values of ``field`` in block order, or null if ``blocks`` is null."""
    return F.array_compact(F.col("blocks").getField(field))


def distinct_block_values(field: str) -> Column:
    """Return deduplicated ``block_values``. Avoids higher-order functions to stay eligible for codegen."""
    return F.array_except(
        F.col("blocks").getField(field), F.array(F.lit(None).cast("string"))
    )


def first_text() -> Column:
    """Return the first non-null block text in the response."""
    return F.get(distinct_block_values("text"), 0)


def last_text() -> Column:
    """Return the last non-null block text, which differs from the first when the response has a preamble."""
    return F.try_element_at(block_values("text"), F.lit(-1))


def call_failed() -> Column:
    """Return whether the call failed. An empty error message also counts as a failure."""
    return F.col("error_message").isNotNull()


def outcome(text: Column) -> Column:
    """Classify a response: 'update' if ``text`` should be stored as news, otherwise the reason to skip it."""
    return (
        F.when(call_failed(), "error")
        .when(text.isNull(), "no_response")
        .when(text == "", "empty")
        .when(text.contains(NO_NEWS_MARKER), "no_update")
        .when(text.contains(ERROR_MARKER), "error_text")
        .otherwise(UPDATE)
    )


def is_void(news: Column) -> Column:
    """Return whether the stored news is null, blank or the placeholder."""
    return news.isNull() | (strip_whitespace(news) == "") | (news == PLACEHOLDER)
