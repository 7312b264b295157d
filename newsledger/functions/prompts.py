"""Expressions that build the search service prompt for a feature."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsledger.functions.answers import NO_NEWS_MARKER
from newsledger.functions.times import iso_text
from newsledger.schemas import ID, NEWS_UPDATED, TEXT_COLUMNS

# The last line of the prompt requests NO_NEWS_MARKER, which identifies responses without news.
PROMPT_TEMPLATE = """
Search for the latest news and updates about the {core_feature} feature in the {car_name} ({car_model})
manufactured by {car_manufacturer}.

Current information we have (from {news_updated}):
{core_feature_news}

Please search for:
1. Any recent announcements or updates about this specific feature
2. Software updates or improvements
3. New capabilities or enhancements
4. Safety certifications or regulatory approvals
5. Market availability changes

If you find new information that is different from what we currently have, please summarize it concisely in 1-2 sentences.
If there is no new information, please respond with "No new updates found."
"""
MISSING_VALUE = "None"


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{name}`` placeholder with its column value. Braces within values are left unchanged."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(F.coalesce(values[name].cast("string"), F.lit(MISSING_VALUE)))
    return F.concat(*parts)


def prompt(template: str = PROMPT_TEMPLATE) -> Column:
    """Build the prompt for a row of the feature table."""
    values = {name: F.col(name) for name in TEXT_COLUMNS}
    values[NEWS_UPDATED] = iso_text(F.col(NEWS_UPDATED), separator=" ")
    return fill_template(template, values).alias("prompt")


def prompt_by_id() -> Column:
    """Build the prompt for an item when only its feature id is known."""
    template = f'What is new about car feature {{id}}? If nothing is, respond with "{NO_NEWS_MARKER}."'
    return fill_template(template, {"id": F.col(ID)}).alias("prompt")
