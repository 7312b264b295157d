"""Analyze the updates in a change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.answers import is_void
from newsledger.functions.images import image
from newsledger.functions.text import wording
from newsledger.functions.times import microsecond_text, seconds
from newsledger.limits import Limits
from newsledger.operators.feed import (
    NEW_VALUE_TYPES,
    events,
    is_change_type,
    pair_update_images,
)
from newsledger.operators.ordered import OrderedGroups, Lag, RowNumber
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    CHANGE_KEY,
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    DELETE,
    ID,
    NEWS,
    NEWS_UPDATED,
    POSTIMAGE,
    VALUE_COLUMNS,
    COMMIT_VERSION,
)


def find_significant_updates(feed: DataFrame) -> DataFrame:
    """Return updates that changed the news text, ignoring differences in whitespace and ASCII case."""
    image_pairs = pair_update_images(
        feed,
        F.struct(NEWS),
        F.struct(COMMIT_TIMESTAMP, "car_name", "core_feature", NEWS),
    )
    old_news = F.col("before")[NEWS]
    new_news = F.col("after")[NEWS]
    return image_pairs.where(
        F.col("after").isNotNull() & ~wording(old_news).eqNullSafe(wording(new_news))
    ).select(
        ID,
        COMMIT_VERSION,
        f"after.{COMMIT_TIMESTAMP}",
        "after.car_name",
        "after.core_feature",
        old_news.alias("old_news"),
        new_news.alias("new_news"),
    )


def get_column_changes(feed: DataFrame) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""

    def format_value(image_col: str, name: str) -> Column:
        return (
            microsecond_text(F.col(image_col)[name])
            if name == NEWS_UPDATED
            else F.col(image_col)[name]
        )

    image_pairs = pair_update_images(
        feed, image(), image().withField(COMMIT_TIMESTAMP, F.col(COMMIT_TIMESTAMP))
    ).dropna()
    column_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            format_value("before", name).alias("old_value"),
            format_value("after", name).alias("new_value"),
        )
        for name in VALUE_COLUMNS
    )
    unpivoted = image_pairs.select(
        ID,
        COMMIT_VERSION,
        f"after.{COMMIT_TIMESTAMP}",
        F.inline(F.array(*column_structs)),
    )
    return unpivoted.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def find_misdated_updates(
    feed: DataFrame, tolerance_seconds: int = Limits.item_seconds
) -> DataFrame:
    """Return updates that set ``news_updated`` 'ahead_of_commit' by more than the tolerance, or moved it 'backwards'.

    Merges keep the latest timestamp, so a future value blocks valid updates and a backdated one allows stale overwrites.
    """
    image_pairs = pair_update_images(
        feed, F.struct(NEWS_UPDATED), F.struct(COMMIT_TIMESTAMP, NEWS_UPDATED)
    )
    old_ts = F.col("before")[NEWS_UPDATED]
    new_ts = F.col("after")[NEWS_UPDATED]
    commit_ts = F.col("after")[COMMIT_TIMESTAMP]
    is_ahead_of_commit = (
        new_ts > commit_ts + seconds(tolerance_seconds)
    ) & ~new_ts.eqNullSafe(old_ts)
    finding = F.when(is_ahead_of_commit, "ahead_of_commit").when(
        new_ts < old_ts, "backwards"
    )
    return image_pairs.where(finding.isNotNull()).select(
        ID,
        COMMIT_VERSION,
        commit_ts.alias(COMMIT_TIMESTAMP),
        finding.alias("finding"),
        old_ts.alias("old_time"),
        new_ts.alias("new_time"),
    )


def find_recycled_news(feed: DataFrame) -> DataFrame:
    """Return updates that reverted an id's news to a text it had before its previous value."""
    new_values = feed.where(is_change_type(*NEW_VALUE_TYPES)).select(*CHANGE_KEY, NEWS)
    by_version = OrderedGroups(Sample.of(new_values), [COMMIT_VERSION], key=ID)
    versions = by_version.scan(
        by_version.last_of_ties(new_values, CHANGE_TYPE),
        version_before=Lag(COMMIT_VERSION),
    )
    non_null_news = versions.where(F.col(NEWS).isNotNull())
    occurrences = by_version.scan(
        non_null_news,
        within=[NEWS],
        last_seen_version=Lag(COMMIT_VERSION),
        sighting=RowNumber(),
    )
    return occurrences.where(
        is_change_type(POSTIMAGE)
        & (F.col("last_seen_version") < F.col("version_before"))
    ).select(
        ID,
        COMMIT_VERSION,
        NEWS,
        "last_seen_version",
        (F.col("sighting") - 1).alias("times_seen"),
    )


def find_placeholder_news(feed: DataFrame) -> DataFrame:
    """Return non-deleted features whose current news is a placeholder, with their last valid news, if any."""
    is_placeholder = is_void(F.col(NEWS))
    restore_candidate = F.struct(
        F.col(COMMIT_VERSION).alias("restored_version"),
        F.col(NEWS).alias("restored_news"),
        F.col(NEWS_UPDATED).alias("restored_news_updated"),
    )
    latest_per_id = (
        events(feed.select(*CHANGE_KEY, NEWS, NEWS_UPDATED))
        .groupBy(ID)
        .agg(
            F.max(COMMIT_VERSION).alias("void_version"),
            F.max_by(is_placeholder & ~is_change_type(DELETE), COMMIT_VERSION).alias(
                "is_void"
            ),
            F.max(
                F.when(~is_placeholder & ~is_change_type(DELETE), restore_candidate)
            ).alias("real"),
        )
    )
    return latest_per_id.where("is_void").select(ID, "void_version", "real.*")
