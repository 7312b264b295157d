"""Ordered timelines of a table's runs, days or exports. Their size grows with time, not with data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsledger.operators.skew import broadcast_if_small


def build_timeline(df: DataFrame, time_col: str, *tie_breakers: str) -> DataFrame:
    """Number distinct entries with a 1-based ``slot``, and add ``last_slot`` and the previous and next times."""
    time_window = Window.orderBy(time_col, *tie_breakers)
    unbounded_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    timeline = (
        df.select(time_col, *tie_breakers)
        .distinct()
        .select(
            time_col,
            *tie_breakers,
            F.row_number().over(time_window).cast("bigint").alias("slot"),
            F.count("*").over(unbounded_window).alias("last_slot"),
            F.lag(time_col).over(time_window).alias("previous_time"),
            F.lead(time_col).over(time_window).alias("next_time"),
        )
    )
    return broadcast_if_small(timeline)


def build_run_timeline(runs: DataFrame) -> DataFrame:
    """Build a timeline of runs ordered by start time."""
    return build_timeline(runs, "started_at", "run_id")
