"""Streaming sinks for search service responses. Duplicate responses are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newsledger.functions.answers import call_failed
from newsledger.functions.times import seconds
from newsledger.limits import Limits
from newsledger.operators.items import deduplicate_features
from newsledger.operators.responses import judged
from newsledger.operators.skew import (
    Sample,
    get_latest_per_key,
    salted_lookup_join,
    prefilter_by_keys,
)
from newsledger.schemas import (
    BIGINT,
    FEATURE_COLUMNS,
    FEATURES_SCHEMA,
    FLAG,
    ID,
    NEWS,
    NEWS_UPDATED,
    RESPONSES_SCHEMA,
    TASKS_SCHEMA,
    TEXT,
    TIME,
    select_fields,
    schema,
)
from newsledger.sources.versioned import Commit, Part
from newsledger.streaming.sink import AggregateSink, MicroBatch, StreamSink

_UNKNOWN = "unknown"
_CALLS_PART = "calls"
_ANSWERS_SCHEMA = schema(
    select_fields(RESPONSES_SCHEMA, "response_id", "run_id", ID, "finished_at"),
    outcome=TEXT,
    text=TEXT,
)
_TASKS_SCHEMA = select_fields(
    TASKS_SCHEMA, "task_id", "run_id", "item_param", "started_at"
)
_CALLS_SCHEMA = schema(
    select_fields(RESPONSES_SCHEMA, "task_id", "response_id", "finished_at"),
    failed=FLAG,
)
_TEXT_BLOCKS_TYPE = ArrayType(schema(text=TEXT))
_CALL_COLUMNS = ("response_id", "finished_at", "error_message")


class LiveFeatureTable(StreamSink):
    """The feature table with answers applied as they arrive. An older answer never overwrites newer news.

    ``fresh_answers`` counts the accepted answers that finished after the feature's initial ``news_updated``.
    """

    logs = {
        "search_responses": schema(
            select_fields(RESPONSES_SCHEMA, *_CALL_COLUMNS, "run_id", ID),
            blocks=_TEXT_BLOCKS_TYPE,
        )
    }
    columns = schema(
        FEATURES_SCHEMA, fresh_answers=BIGINT, response_id=BIGINT, fresh_after=TIME
    )
    key = ID

    def start_from(self, features_df: DataFrame) -> Commit:
        """Seed the table with the features to update, unless it is already initialized."""
        initial_values = {"fresh_answers": F.lit(0), "fresh_after": F.col(NEWS_UPDATED)}
        return self.create(
            deduplicate_features(features_df).withColumns(initial_values)
        )

    def follow(self, responses_df: DataFrame) -> DataFrame:
        return (
            judged(responses_df)
            .select(*_ANSWERS_SCHEMA.names, "accepted")
            .dropDuplicates(["response_id"])
        )

    def combine(self, target_df: DataFrame, batch: MicroBatch) -> DataFrame:
        fresh_df = _join_start_times(batch, target_df).where(
            "accepted AND (fresh_after IS NULL OR finished_at > fresh_after)"
        )
        latest_answer = F.max(F.struct("finished_at", "response_id", "text")).alias(
            "newest"
        )
        answers_df = fresh_df.groupBy(ID).agg(
            latest_answer, F.count("*").alias("arrived")
        )
        current_news = F.struct(
            F.col(NEWS_UPDATED).alias("finished_at"),
            "response_id",
            F.col(NEWS).alias("text"),
        )
        latest_news = F.greatest("newest", current_news)
        return target_df.join(answers_df, ID, "left").withColumns(
            {
                NEWS: latest_news["text"],
                NEWS_UPDATED: latest_news["finished_at"],
                "response_id": latest_news["response_id"],
                "fresh_answers": F.col("fresh_answers")
                + F.coalesce("arrived", F.lit(0)),
            }
        )

    def side_parts(self, target_df: DataFrame, batch: MicroBatch) -> dict[str, Part]:
        unmatched_df = (
            _join_start_times(batch, target_df)
            .where("known IS NULL")
            .select(*_ANSWERS_SCHEMA.names)
        )
        return {_UNKNOWN: _get_unmatched_part(batch.base) + self.stage(unmatched_df)}

    def read(self) -> DataFrame:
        return super().read().select(*FEATURE_COLUMNS, "fresh_answers")

    def unknown_responses(self) -> DataFrame:
        """Return the responses that were quarantined because their feature ID is not in the table."""
        return self.load(_get_unmatched_part(self.head()))


def _join_start_times(batch: MicroBatch, target_df: DataFrame) -> DataFrame:
    start_times_df = target_df.select(ID, "fresh_after", F.lit(True).alias("known"))
    return salted_lookup_join(
        batch.rows,
        start_times_df,
        ID,
        ["response_id"],
        sample=Sample.of(batch.rows, batch.count),
    )


def _get_unmatched_part(commit: Commit) -> Part:
    return commit.parts.get(_UNKNOWN, Part.of(_ANSWERS_SCHEMA))


class CallHealth(AggregateSink):
    """Counts calls, failures and searches per 10-minute window. A failure rate above 50% is flagged as an outage."""

    logs = {
        "search_responses": select_fields(
            RESPONSES_SCHEMA, *_CALL_COLUMNS, "call_usage"
        )
    }
    columns = schema(
        window_start=TIME,
        calls=BIGINT,
        failed_calls=BIGINT,
        searches=BIGINT,
        outage=FLAG,
    )
    key = "window_start"
    window = "10 minutes"

    def follow(self, responses_df: DataFrame) -> DataFrame:
        calls_df = responses_df.select(
            "response_id",
            F.window("finished_at", self.window)["start"].alias("window_start"),
            call_failed().alias("failed"),
            F.coalesce("call_usage.searches", F.lit(0)).alias("searches"),
        )
        window_stats_df = (
            calls_df.dropDuplicates(["response_id"])
            .groupBy("window_start")
            .agg(
                F.count("*").alias("calls"),
                F.count_if("failed").alias("failed_calls"),
                F.sum("searches").alias("searches"),
            )
        )
        return window_stats_df.withColumn(
            "outage", 2 * F.col("failed_calls") > F.col("calls")
        )


class UnansweredTasks(StreamSink):
    """Tracks started tasks with no successful call within the timeout, by joining them to all calls seen so far.

    A task is added when first seen and removed once such a call is received, however late the record arrives.
    Calls are persisted alongside the table and joined in each micro-batch. A stream-stream join would keep both logs
    in the state store, since state is never evicted without a watermark.
    """

    logs = {
        "item_tasks": _TASKS_SCHEMA,
        "search_responses": select_fields(RESPONSES_SCHEMA, *_CALL_COLUMNS, "task_id"),
    }
    columns = schema(_TASKS_SCHEMA, failed_calls=BIGINT)
    key = "task_id"
    #: Each batch adds a folder of calls. At this threshold they are compacted into one to limit small files.
    max_call_folders = 100

    def __init__(self, spark: SparkSession, path: str, limits: Limits = Limits()):
        super().__init__(spark, path)
        self.limits = limits

    def follow(self, tasks_df: DataFrame, responses_df: DataFrame) -> DataFrame:
        """Union started tasks with calls. Only failed calls need an exact count, so only they keep ``response_id``."""
        is_failed = call_failed()
        calls_df = responses_df.withColumns(
            {
                "failed": is_failed,
                "response_id": F.when(is_failed, F.col("response_id")),
            }
        )
        return tasks_df.unionByName(
            calls_df.select(*_CALLS_SCHEMA.names), allowMissingColumns=True
        )

    def combine(self, target_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Re-evaluate each task in the batch against all its calls, so arrival order and duplicates do not matter."""
        new_tasks_df = batch.rows.where("started_at IS NOT NULL").select(
            *_TASKS_SCHEMA.names
        )
        tasks_df = get_latest_per_key(
            target_df.unionByName(new_tasks_df, allowMissingColumns=True),
            ["task_id"],
            ["failed_calls"],
        )
        previous_calls_df = prefilter_by_keys(
            self.load(_get_calls_part(batch.base)),
            batch.rows.select("task_id"),
            batch.count,
        )
        calls_df = previous_calls_df.unionByName(_select_calls(batch))
        started_at = F.col("started_at")
        is_failed = F.col("failed")
        deduplicated_df = calls_df.where(~is_failed).unionByName(
            calls_df.where(is_failed).dropDuplicates(["response_id"])
        )
        joined_df = salted_lookup_join(
            deduplicated_df,
            tasks_df,
            "task_id",
            ["finished_at"],
            "right",
            Sample.of(calls_df),
        )
        within_timeout = F.col("finished_at").between(
            started_at, started_at + seconds(self.limits.item_seconds)
        )
        counts_df = joined_df.groupBy(*self.columns.names).agg(
            F.count_if(within_timeout & is_failed).alias("failures"),
            F.count_if(within_timeout & ~is_failed).alias("answers"),
        )
        # Preserve the stored count for tasks that are not in this batch, since their calls may not have been read.
        return counts_df.where("answers = 0").withColumn(
            "failed_calls", F.greatest("failed_calls", "failures")
        )

    def side_parts(self, target_df: DataFrame, batch: MicroBatch) -> dict[str, Part]:
        calls_part = _get_calls_part(batch.base)
        if len(calls_part.folders) >= self.max_call_folders:
            calls_part = self.stage(self.load(calls_part))
        return {_CALLS_PART: calls_part + self.stage(_select_calls(batch))}


def _select_calls(batch: MicroBatch) -> DataFrame:
    return batch.rows.where("failed IS NOT NULL").select(*_CALLS_SCHEMA.names)


def _get_calls_part(commit: Commit) -> Part:
    return commit.parts.get(_CALLS_PART, Part.of(_CALLS_SCHEMA))
