"""Derive changes and history from a source that only provides full snapshot exports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsledger.functions.images import change_rows, image
from newsledger.operators.calendars import build_timeline
from newsledger.operators.history import generate_surrogate_key, validity_columns
from newsledger.operators.skew import repartition_unless_skewed
from newsledger.schemas import (
    CHANGE_COLUMNS,
    COMMIT_TIMESTAMP,
    FEATURE_COLUMNS,
    ID,
    NEWS_UPDATED,
    SURROGATE_KEY,
    TEXT_COLUMNS,
    COMMIT_VERSION,
)


def _export_window() -> WindowSpec:
    """Return a window partitioned by id and ordered by export.

    ``get_latest_images`` leaves at most one row per id and export, so partitions stay small even for hot keys.
    """
    return Window.partitionBy(ID).orderBy("slot")


def get_rows_without_id(exports: DataFrame) -> DataFrame:
    """Return rows with a null id, which cannot be matched to a feature."""
    return exports.where(F.col(ID).isNull())


def get_latest_images(exports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``image`` with the latest news per key, breaking ties deterministically on the text columns."""
    latest = F.max(F.struct(NEWS_UPDATED, *TEXT_COLUMNS)).alias("best")
    latest_rows = (
        exports.where(F.col(ID).isNotNull())
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "best.*")
    )
    return latest_rows.select(*keys, image().alias("image"))


def _compare_adjacent_exports(exports: DataFrame) -> DataFrame:
    """Return one row per id and export, compared with the previous and next exports.

    ``before`` is the id's image in the previous export; ``vanishes`` flags ids missing from the next export.
    """
    timeline = build_timeline(
        exports.groupBy("exported_at").count(), "exported_at", "count"
    )
    partitioned = repartition_unless_skewed(
        exports.where(F.col(ID).isNotNull()),
        ID,
        timeline.agg(F.sum("count")).first()[0] or 0,
    )
    images = get_latest_images(partitioned, [ID, "exported_at"]).join(
        timeline.drop("count"), "exported_at"
    )
    slot = F.col("slot")
    next_seen_slot = F.coalesce(
        F.lead(slot).over(_export_window()), F.col("last_slot") + 1
    )
    previous_image = F.when(
        F.lag(slot).over(_export_window()) == slot - 1,
        F.lag("image").over(_export_window()),
    )
    return images.withColumns(
        {"before": previous_image, "vanishes": next_seen_slot > slot + 1}
    )


def export_changes(exports: DataFrame) -> DataFrame:
    """Build a change feed with one version per export, processing all exports in a single pass."""
    current_image = F.col("image")
    previous_image = F.col("before")
    slot = F.col("slot")

    def build_transition(old, new, version, timestamp_col):
        return F.struct(
            old.alias("old"),
            new.alias("new"),
            version.alias(COMMIT_VERSION),
            F.col(timestamp_col).alias(COMMIT_TIMESTAMP),
        )

    null_image = F.when(F.lit(False), current_image)
    upsert = build_transition(previous_image, current_image, slot, "exported_at")
    delete = build_transition(
        F.when(F.col("vanishes"), current_image), null_image, slot + 1, "next_time"
    )
    transitions = _compare_adjacent_exports(exports).select(
        ID, F.inline(F.array(upsert, delete))
    )
    old, new = F.col("old"), F.col("new")
    changes = transitions.where(~old.eqNullSafe(new)).select(
        ID, change_rows(old, new), COMMIT_VERSION, COMMIT_TIMESTAMP
    )
    return changes.select(*CHANGE_COLUMNS)


def build_history_from_exports(exports: DataFrame) -> DataFrame:
    """Build one history row per run of consecutive exports in which an id's values are unchanged."""
    is_interval_start = ~F.col("image").eqNullSafe(F.col("before"))
    boundaries = (
        _compare_adjacent_exports(exports)
        .withColumn("begins", is_interval_start)
        .where("begins OR vanishes")
    )
    # The boundary after an interval's start is either the next interval's start or the last row before a delete.
    previous_end_time = F.when(F.col("begins"), F.col("exported_at")).otherwise(
        F.col("next_time")
    )
    end_time = F.when(F.col("vanishes"), F.col("next_time")).otherwise(
        F.lead(previous_end_time).over(_export_window())
    )
    intervals = (
        boundaries.withColumn("end", end_time)
        .where("begins")
        .select(ID, "image.*", "exported_at", "end")
    )
    return intervals.select(
        *FEATURE_COLUMNS,
        *validity_columns(F.col("exported_at"), F.col("end")),
        generate_surrogate_key().alias(SURROGATE_KEY)
    )


def compute_upsert_changes(features: DataFrame, exports: DataFrame) -> DataFrame:
    """Return inserts for ids missing from the table, and updates where an export has strictly newer news."""
    candidates = get_latest_images(exports, [ID]).join(
        features.select(ID, image().alias("stored")), ID, "left"
    )
    source, target = F.col("image"), F.col("stored")
    is_newer = F.coalesce(
        source[NEWS_UPDATED] > target[NEWS_UPDATED], source[NEWS_UPDATED].isNotNull()
    )
    return candidates.where(target.isNull() | is_newer).select(
        ID, change_rows(target, source)
    )
