"""Reports on the outcomes, cost and limit compliance of past refresh runs."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.answers import call_failed
from newsledger.functions.text import normalize_name, manufacturer_or_unknown
from newsledger.functions.times import seconds, seconds_between
from newsledger.limits import Limits
from newsledger.operators.ordered import OrderedGroups, RunningSum
from newsledger.operators.responses import RUN_ITEM_KEY, judged
from newsledger.operators.skew import KeyPartitioning, Sample
from newsledger.schemas import ID

USAGE_FIELDS = ("searches", "input_tokens", "output_tokens")
LATENCY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
# The rank error of an estimate is at most 1 / accuracy of a run's call count.
_QUANTILE_ACCURACY = 2_000


def usage() -> list[Column]:
    """Return a call's billed usage as the ``USAGE_FIELDS`` columns, defaulting missing values to 0."""
    return [
        F.coalesce(F.col("call_usage")[name], F.lit(0)).alias(name)
        for name in USAGE_FIELDS
    ]


def _deduplicate_calls(
    responses: DataFrame,
    *columns: Column | str,
    partitioning: KeyPartitioning | None = None,
) -> DataFrame:
    calls = judged(responses).select("response_id", *RUN_ITEM_KEY, *columns)
    return calls.distinct() if partitioning is None else partitioning.distinct(calls)


def summarize_run_outcomes(
    runs: DataFrame, tasks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize item and call outcomes per run. A hidden failure is a task marked 'success' whose calls all failed."""
    succeeded = F.col("result_state").eqNullSafe("success")
    failed_tasks = (
        responses.groupBy("task_id")
        .agg(F.bool_and(call_failed()).alias("failed"))
        .where("failed")
    )
    item_stats = (
        tasks.join(failed_tasks, "task_id", "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(~succeeded).alias("unsuccessful_items"),
            F.count_if(succeeded & F.col("failed")).alias("hidden_failures"),
        )
    )
    per_feature = (
        _deduplicate_calls(responses, "failed", "accepted")
        .groupBy(*RUN_ITEM_KEY)
        .agg(
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failed"),
            F.bool_or("accepted").alias("has_news"),
        )
    )
    call_stats = per_feature.groupBy("run_id").agg(
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed_calls"),
        F.count_if("has_news").alias("features_with_news"),
    )
    report = (
        runs.select("run_id")
        .join(item_stats, "run_id", "left")
        .join(call_stats, "run_id", "left")
        .fillna(0)
    )
    return report.withColumn("error_rate", F.try_divide("failed_calls", "calls"))


def check_run_limits(
    runs: DataFrame, tasks: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Check each run's duration, item durations and peak concurrency against ``limits``."""
    duration = F.col("ended_at") - F.col("started_at")
    item_stats = tasks.groupBy("run_id").agg(
        F.count_if(duration > seconds(limits.item_seconds)).alias("slow_items"),
        F.count_if(F.col("ended_at").isNull()).alias("open_items"),
    )
    report = (
        runs.select(
            "run_id", (duration > seconds(limits.run_seconds)).alias("run_too_long")
        )
        .join(item_stats, "run_id", "left")
        .join(_compute_peak_concurrency(tasks), "run_id", "left")
        .fillna(0)
    )
    return report.withColumn(
        "too_many_at_once", F.col("peak_items") > limits.calls_at_once
    )


def _compute_peak_concurrency(tasks: DataFrame) -> DataFrame:
    """Compute each run's peak concurrency from a running sum of task start (+1) and end (-1) events."""
    events = tasks.where("ended_at > started_at").select(
        "run_id",
        F.stack(F.lit(2), "started_at", F.lit(1), "ended_at", F.lit(-1)).alias(
            "instant", "step"
        ),
    )
    deltas = events.groupBy("run_id", "instant").agg(F.sum("step").alias("step"))
    concurrency = OrderedGroups(Sample.of(events), ["instant"], key="run_id").scan(
        deltas, active=RunningSum("step")
    )
    levels = concurrency.groupBy("run_id", "active").agg(
        F.min("instant").alias("first_at")
    )
    return levels.groupBy("run_id").agg(
        F.max("active").alias("peak_items"),
        F.max_by("first_at", "active").alias("peak_at"),
    )


def summarize_search_usage(
    responses: DataFrame, features: DataFrame, limits: Limits = Limits()
) -> DataFrame:
    """Total the calls, searches and tokens per run and manufacturer. Deduplication and the join share one shuffle."""
    over_limit = (F.col("searches") > limits.searches) | (
        F.col("output_tokens") > limits.output_tokens
    )
    by_feature = KeyPartitioning.of(responses, ID, "response_id")
    calls = _deduplicate_calls(responses, "accepted", *usage(), partitioning=by_feature)
    manufacturers = features.select(ID, "car_manufacturer").distinct()
    per_manufacturer = (
        by_feature.lookup(calls, manufacturers)
        .groupBy("run_id", manufacturer_or_unknown())
        .agg(
            F.count("*").alias("calls"),
            *(F.sum(name).alias(name) for name in USAGE_FIELDS),
            F.count_if(over_limit).alias("over_limit_calls"),
            F.count_if("accepted").alias("accepted_calls"),
        )
    )
    return per_manufacturer.withColumn(
        "searches_per_update", F.try_divide("searches", "accepted_calls")
    )


def failure_streaks(responses: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find consecutive runs in which all calls for an id failed. Each window partition has one row per run."""
    per_run = (
        _deduplicate_calls(responses, "failed")
        .groupBy(*RUN_ITEM_KEY)
        .agg(F.count("*").alias("calls"), F.bool_and("failed").alias("failed"))
    )
    by_run = Window.partitionBy(ID).orderBy("run_id")
    with_streak_id = per_run.withColumns(
        {
            "good_runs": F.count_if(~F.col("failed")).over(by_run),
            "is_last": F.lead("run_id").over(by_run).isNull(),
        }
    )
    streaks = (
        with_streak_id.where("failed")
        .groupBy(ID, "good_runs")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            F.count("*").alias("failed_runs"),
            F.sum("calls").alias("failed_calls"),
            F.bool_or("is_last").alias("ongoing"),
        )
    )
    return streaks.where(F.col("failed_runs") >= min_runs).drop("good_runs")


def summarize_retry_success(responses: DataFrame) -> DataFrame:
    """Count retried and recovered items, grouped by the kind of error on their first call.

    The error kind is the message's leading three-digit status code. If there is none, it is the lowercased first
    line with each number replaced by '#', falling back to 'no message'.
    """
    call_order = F.struct("requested_at", "response_id")
    status_code = F.nullif(
        F.regexp_extract("error_message", r"\A([0-9]{3})(?![0-9])", 1), F.lit("")
    )
    first_line = normalize_name(
        F.regexp_replace(
            F.regexp_extract("error_message", r"[^\r\n]*", 0), "[0-9]+", "#"
        )
    )
    error_kind = F.coalesce(status_code, first_line, F.lit("no message"))
    items = responses.groupBy(*RUN_ITEM_KEY).agg(
        F.min_by(F.when(call_failed(), error_kind), call_order).alias("error_kind"),
        (F.min("response_id") < F.max("response_id")).alias("retried"),
        F.bool_or(~call_failed()).alias("recovered"),
    )
    per_error_kind = (
        items.dropna()
        .groupBy("error_kind")
        .agg(
            F.count("*").alias("failed_items"),
            F.count_if("retried").alias("retried_items"),
            F.count_if("recovered").alias("recovered_items"),
        )
    )
    return per_error_kind.withColumn(
        "recovery_rate", F.try_divide("recovered_items", "retried_items")
    )


def estimate_call_latency(responses: DataFrame) -> DataFrame:
    """Estimate each run's median and tail call latency with mergeable sketches. Negative durations are excluded."""
    latency = seconds_between(F.col("requested_at"), F.col("finished_at")).alias(
        "seconds"
    )
    calls = (
        responses.where("finished_at >= requested_at")
        .select("response_id", "run_id", latency)
        .distinct()
    )
    quantiles = F.percentile_approx(
        "seconds", list(LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    per_run = calls.groupBy("run_id").agg(
        F.count("*").alias("calls"), quantiles.alias("quantiles")
    )
    return per_run.select(
        "run_id",
        "calls",
        *(
            F.col("quantiles")[n].alias(name)
            for n, name in enumerate(LATENCY_QUANTILES)
        ),
    )


def find_hot_features(responses: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Return the ids whose fraction of a run's calls exceeds ``threshold``.

    The counts are exact: deduplication already requires the only large shuffle, and a sketch cannot replace it.
    """
    per_feature = (
        _deduplicate_calls(responses)
        .groupBy(*RUN_ITEM_KEY)
        .agg(F.count("*").alias("estimated_calls"))
    )
    per_run = per_feature.groupBy("run_id").agg(
        F.sum("estimated_calls").alias("run_calls")
    )
    # At most 1 / threshold ids can exceed the threshold. Spark applies that limit in every task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.desc("estimated_calls"), ID)
    )
    top_features = per_feature.withColumn("place", rank).where(
        F.col("place") <= math.ceil(1 / threshold)
    )
    hot_features = top_features.join(per_run, "run_id").where(
        F.col("estimated_calls") > threshold * F.col("run_calls")
    )
    return hot_features.select(*RUN_ITEM_KEY, "run_calls", "estimated_calls")
