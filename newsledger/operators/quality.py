"""Data quality checks for the feature table and its history. Reports have one row per check, even if it passed."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.operators.ordered import PrecedingMax, Lead, OrderedGroups
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    END,
    FEATURE_COLUMNS,
    ID,
    IS_CURRENT,
    START,
    SURROGATE_KEY,
)


class DataQualityError(ValueError):
    """Output failed its data quality checks and was not published."""


def require_checks_passed(checks: DataFrame) -> None:
    """Raise ``DataQualityError`` unless all ``checks`` passed."""
    failed = {
        check.check_name: check.failed_rows
        for check in checks.where(~F.col("passed")).collect()
    }
    if failed:
        raise DataQualityError(f"failing rows per check: {failed}")


def run_feature_checks(df: DataFrame, unique_within: Sequence[str] = ()) -> DataFrame:
    """Count nulls, and rows whose id is duplicated or conflicting within their ``unique_within`` group."""
    variants = df.groupBy(*unique_within, *FEATURE_COLUMNS).count()
    per_id = variants.groupBy(*unique_within, ID).agg(
        F.sum("count").alias("rows"),
        F.count("*").alias("variants"),
        *(
            F.sum(F.when(F.col(name).isNull(), F.col("count"))).alias(f"null_{name}")
            for name in FEATURE_COLUMNS
        ),
    )
    has_id = F.col(ID).isNotNull()
    failure_counts = {
        **{f"null_{name}": F.col(f"null_{name}") for name in FEATURE_COLUMNS},
        "repeated_id": F.when(has_id & (F.col("rows") > 1), F.col("rows")),
        "conflicting_id": F.when(has_id & (F.col("variants") > 1), F.col("rows")),
    }
    total = _sum_or_zero("rows").alias("total_rows")
    return _build_check_report(
        per_id,
        {
            name: [total, _sum_or_zero(count).alias("failed_rows")]
            for name, count in failure_counts.items()
        },
    )


def run_history_checks(history: DataFrame) -> DataFrame:
    """Count the rows and ids that violate each SCD Type 2 constraint."""
    start = F.col(START)
    end = F.col(END)
    is_current = F.col(IS_CURRENT)
    row_counts = history.groupBy(ID).agg(
        F.count("*").alias("rows"),
        F.count_if(is_current).alias("current"),
        F.count_if(~is_current.eqNullSafe(end.isNull())).alias("flag_mismatch"),
        F.count_if(start.isNull()).alias("null_start"),
        F.count_if(start > end).alias("start_after_end"),
    )
    # Count rows with a unique surrogate key instead of duplicates, to avoid joining back on a possibly skewed key.
    key_counts = history.groupBy(SURROGATE_KEY).agg(
        F.count("*").alias("sole_key"), F.min(ID).alias(ID)
    )
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            row_counts,
            _count_overlapping_rows(history),
            key_counts.where("sole_key = 1").drop(SURROGATE_KEY),
        ],
    )
    per_id = counts.groupBy(ID).agg(
        *(_sum_or_zero(name).alias(name) for name in counts.columns if name != ID)
    )
    total_count = F.col("rows")
    current_count = F.col("current")
    failure_counts = {
        "many_current": F.when(current_count > 1, current_count),
        "no_current": F.when(current_count == 0, total_count),
        **{
            name: F.col(name)
            for name in ("flag_mismatch", "null_start", "start_after_end", "overlap")
        },
        "repeated_surrogate_key": total_count - F.col("sole_key"),
    }
    return _build_check_report(
        per_id,
        {
            name: [
                _sum_or_zero(count).alias("failed_rows"),
                F.count_if(count > 0).alias("failed_ids"),
            ]
            for name, count in failure_counts.items()
        },
    )


def _count_overlapping_rows(history: DataFrame) -> DataFrame:
    """Count rows with overlapping validity intervals per id and start time, without a self-join.

    Sorted by start time, a row overlaps another if it has the same start, begins before an earlier row ends,
    or extends past the next start.
    """
    start, end = F.col(START), F.col(END)
    intervals = history.where(start.isNotNull() & (end.isNull() | (end > start)))
    by_start = OrderedGroups(Sample.of(intervals), [START], key=ID)
    per_start = by_start.ties(intervals).agg(
        F.count("*").alias("overlap"),
        F.bool_or(end.isNull()).alias("endless"),
        F.max(end).alias(END),
    )
    windowed = by_start.scan(
        per_start,
        endless_before=PrecedingMax("endless"),
        end_before=PrecedingMax(END),
        next_start=Lead(START),
    )
    overlaps_next = F.col("next_start").isNotNull() & (
        F.col("endless") | (end > F.col("next_start"))
    )
    overlaps_earlier = F.col("endless_before") | (F.col("end_before") > start)
    return windowed.where(
        (F.col("overlap") > 1) | overlaps_earlier | overlaps_next
    ).select(ID, "overlap")


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _build_check_report(df: DataFrame, checks: dict[str, list[Column]]) -> DataFrame:
    """Compute the aggregates for all checks in one pass, then unpivot them to one row per check."""
    results = (
        F.struct(F.lit(name).alias("check_name"), *aggregates)
        for name, aggregates in checks.items()
    )
    report = df.agg(F.array(*results).alias("checks")).select(F.inline("checks"))
    return report.withColumn("passed", F.col("failed_rows") == 0)
