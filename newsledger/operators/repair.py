"""Repair a history table corrupted by reruns and interrupted jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.operators.history import generate_surrogate_key, validity_columns
from newsledger.operators.ordered import Lead, OrderedGroups, RowNumber
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    END,
    FEATURE_COLUMNS,
    HISTORY_COLUMNS,
    ID,
    IS_CURRENT,
    NEWS_UPDATED,
    START,
    SURROGATE_KEY,
    TEXT_COLUMNS,
)


def _effective_start() -> Column:
    return F.coalesce(START, NEWS_UPDATED)


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep one unmodified row per id and effective start, preferring the lowest surrogate key, then the latest news."""
    priority = F.struct(
        F.bitwise_not(SURROGATE_KEY).alias("inverted_key"), NEWS_UPDATED, *TEXT_COLUMNS
    )
    other_cols = [name for name in history.columns if name not in FEATURE_COLUMNS]
    preferred_row = F.max(
        F.struct(priority.alias("preference"), F.struct(*other_cols).alias("rest"))
    ).alias("best")
    versions = (
        history.where(_effective_start().isNotNull())
        .groupBy(ID, _effective_start())
        .agg(preferred_row)
    )
    return versions.select(ID, "best.preference.*", "best.rest.*").select(
        *history.columns
    )


def get_dropped_rows(history: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rows removed by deduplication, each with a ``reason`` and the number of ``copies`` dropped."""
    signed_counts = history.withColumn("copies", F.lit(1)).unionByName(
        deduplicated.withColumn("copies", F.lit(-1))
    )
    dropped = (
        signed_counts.groupBy(*HISTORY_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .where("copies > 0")
    )
    return dropped.withColumn(
        "reason",
        F.when(_effective_start().isNull(), "no_start").otherwise("doubled_version"),
    )


def mend(
    deduplicated: DataFrame, last_key: int, row_count: int | None = None
) -> DataFrame:
    """Rebuild end times and current flags after ``deduplicate_history``, and reassign duplicate surrogate keys.

    When rows share a ``stored_key``, the first by id and start time keeps it. The others get new keys above
    ``last_key`` and are flagged as ``rekeyed``.
    """
    df = (
        deduplicated.withColumn(START, _effective_start())
        .withColumnRenamed(SURROGATE_KEY, "stored_key")
        .drop(END, IS_CURRENT)
    )
    sample = Sample.of(df, row_count)
    with_next_start = OrderedGroups(sample, [START], key=ID).scan(
        df, next_start=Lead(START)
    )
    ranked = OrderedGroups(sample, [ID, START], key="stored_key").scan(
        with_next_start, holder=RowNumber()
    )
    needs_new_key = F.col("holder") > 1
    return ranked.select(
        *FEATURE_COLUMNS,
        *validity_columns(F.col(START), F.col("next_start")),
        F.when(needs_new_key, generate_surrogate_key(last_key))
        .otherwise(F.col("stored_key"))
        .alias(SURROGATE_KEY),
        *(name for name in deduplicated.columns if name not in HISTORY_COLUMNS),
        "stored_key",
        needs_new_key.alias("rekeyed"),
    )
