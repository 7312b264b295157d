"""Nightly refresh queries and their individual steps. Offline runs replay logged search responses."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsledger.functions.times import timestamp_literal, utc_now
from newsledger.limits import Limits
from newsledger.operators import items, responses
from newsledger.plans import calls, refresh
from newsledger.plans.history import follow
from newsledger.schemas import (
    BIGINT,
    END,
    FEATURE_COLUMNS,
    FLAG,
    HISTORY_COLUMNS,
    ID,
    IS_CURRENT,
    NEWS,
    START,
    START_VERSION,
    TEXT,
    COMMIT_VERSION,
    schema,
)
from newsledger.services.base import SearchService
from newsledger.services.fan_out import ERROR, OK
from newsledger.services.http import HttpSearchService
from newsledger.services.recorded import (
    RecordedService,
    ReplayService,
    TimedRecordedService,
    build_requests_from_log,
)
from newsledger.sources.answer_log import IMPORTED_ATTEMPT
from newsledger.sources.inputs import read_table, read_tables, records_to_df, table_path
from newsledger.sources.run_log import SUCCESS, get_last_unfinished_run
from newsledger.sources.warehouse import Warehouse

RUN_TIME = datetime(2025, 3, 15, 2)
ON_DEMAND_TIME = datetime(2025, 3, 15, 12)

_RESUMED = schema(
    core_feature_id=BIGINT,
    run_id=BIGINT,
    origin=TEXT,
    response_id=BIGINT,
    updated=FLAG,
    core_feature_news=TEXT,
)


def _create_warehouse_with_features(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    warehouse.features.import_rows(read_table(spark, data_dir, "car_features"))
    return warehouse


def publish_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the work list of distinct feature IDs, numbered in ascending order."""
    table = Warehouse.scratch(spark).table(refresh.WORK_LIST)
    refresh.publish_work_list(table, read_table(spark, data_dir, "car_features"))
    return table.read()


def task_item_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each started task's parameter to a feature row, or report why the lookup failed."""
    return items.resolve_tasks(
        *read_tables(spark, data_dir, "item_tasks", "car_features")
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the search prompt for each feature."""
    return items.prompts(read_table(spark, data_dir, "car_features"))


def bounded_fan_out(
    spark: SparkSession,
    data_dir: str,
    service: SearchService | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Call the service once per logged task, subject to ``limits``, and return each call's stored outcome."""
    log_df = read_table(spark, data_dir, "search_responses")
    answer_log = Warehouse.scratch(spark).answers("tasks")
    requests_df = build_requests_from_log(log_df, ["task_id"], timed=True)
    calls.ask(
        answer_log,
        requests_df,
        service or ReplayService(log_df),
        limits,
        item=["task_id"],
    )
    status = F.col("call_status")
    return answer_log.read().select(
        "task_id",
        ID,
        "response_id",
        status,
        F.when(status == ERROR, F.col("error_message")).alias("error_message"),
        F.when(status == OK, responses.length_or_zero("blocks")).alias("block_count"),
    )


def extract_response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first text block, last text block and source count from each response.

    Comparing the two blocks helps detect preambles that were mistaken for news.
    """
    return responses.extract_response_texts(
        read_table(spark, data_dir, "search_responses")
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as an accepted news update or give the reason it was rejected."""
    return responses.classify(read_table(spark, data_dir, "search_responses"))


def task_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a JSON status record per run and feature for downstream tasks, partitioned by run."""
    status_df = responses.build_status_records(
        read_table(spark, data_dir, "search_responses")
    )
    stored_df = (
        Warehouse.scratch(spark)
        .table("statuses")
        .replace(status_df, partition_by="run_id", file_format="json")
    )
    return stored_df.select(
        *responses.RUN_ITEM_KEY,
        responses.status_key(),
        "processed",
        "updated",
        F.col("timestamp").alias("status_time"),
    )


def retry_queue(
    spark: SparkSession, data_dir: str, max_attempts: int = responses.MAX_ATTEMPTS
) -> DataFrame:
    """Publish items whose calls all failed, separating retryable items from those that exhausted their attempts."""
    table = Warehouse.scratch(spark).table("retries")
    return calls.publish_retry_queue(
        table, read_table(spark, data_dir, "search_responses"), max_attempts
    )


def retry_until_settled(
    spark: SparkSession, data_dir: str, max_attempts: int = responses.MAX_ATTEMPTS
) -> DataFrame:
    """Call the service for every logged item, retry only the failures, and return each item's final outcome."""
    log_df = read_table(spark, data_dir, "search_responses")
    warehouse = Warehouse.scratch(spark)
    requests_df = warehouse.table("requests").replace(
        build_requests_from_log(log_df, responses.RUN_ITEM_KEY, max_attempts)
    )
    answer_log = warehouse.answers("items")
    outcome_table = warehouse.table("outcomes")
    return calls.retry_and_publish_outcomes(
        answer_log,
        outcome_table,
        requests_df,
        ReplayService(log_df),
        max_attempts=max_attempts,
    )


def refresh_feature_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each feature's latest accepted response and return the feature table with an ``updated`` flag."""
    warehouse = _create_warehouse_with_features(spark, data_dir)
    status_table = warehouse.table("statuses")
    refresh.apply_responses(
        warehouse.features,
        status_table,
        read_table(spark, data_dir, "search_responses"),
    )
    return (
        warehouse.features.read()
        .join(status_table.read(), ID)
        .select(*FEATURE_COLUMNS, "updated")
    )


def daily_refresh_workflow(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run one nightly refresh against the feature table and existing history, and return the full history."""
    warehouse = _create_warehouse_with_features(spark, data_dir)
    warehouse.history.adopt(
        table_path(data_dir, "feature_history"), warehouse.features.head().version
    )
    refresh.run_nightly(
        warehouse,
        RecordedService(read_table(spark, data_dir, "search_responses")),
        run_time,
    )
    return warehouse.history.read().select(*HISTORY_COLUMNS)


def refresh_across_deadlines(
    spark: SparkSession,
    data_dir: str,
    service: SearchService | None = None,
    limits: Limits | None = None,
    nights: int = 3,
) -> DataFrame:
    """Run consecutive time-limited nightly refreshes and return the feature table with call counts per ID.

    If ``limits`` is omitted, a caller-supplied service uses the default limits, while the recorded service
    limits each run to 40% of the time needed to process all IDs.
    """
    warehouse = _create_warehouse_with_features(spark, data_dir)
    if service is None:
        service = TimedRecordedService(read_table(spark, data_dir, "search_responses"))
        limits = limits or Limits(
            run_seconds=service.total_microseconds(warehouse.features.read())
            * 40
            // 100
            / 1e6
        )
    options = refresh.RunOptions(limits or Limits())
    for day_offset in range(nights):
        refresh.run_nightly(
            warehouse,
            service,
            RUN_TIME + timedelta(days=day_offset),
            day_offset + 1,
            options,
        )
    call_stats_df = (
        warehouse.calls()
        .groupBy(ID)
        .agg(F.count("*").alias("times_asked"), F.max("run_id").alias("last_run"))
    )
    return (
        warehouse.features.read()
        .join(call_stats_df, ID, "left")
        .fillna(0, "times_asked")
    )


def refresh_chosen_features(
    spark: SparkSession,
    data_dir: str,
    chosen: refresh.FeatureSelection | None = None,
    service: SearchService | None = None,
    run_time: datetime = ON_DEMAND_TIME,
) -> DataFrame:
    """Refresh only the selected IDs and return the feature table with each row's refresh status.

    ``chosen`` defaults to the features of tasks that did not succeed.
    """
    warehouse = _create_warehouse_with_features(spark, data_dir)
    if chosen is None:
        chosen = read_table(spark, data_dir, "item_tasks").where(
            ~F.col("result_state").eqNullSafe(SUCCESS)
        )
    service = service or RecordedService(
        read_table(spark, data_dir, "search_responses")
    )
    run = refresh.run_nightly(warehouse, service, run_time, chosen=chosen)
    features_df = warehouse.features.read().join(
        warehouse.statuses(run.run_id).read(), ID, "left"
    )
    status = (
        F.when(F.col("updated"), "updated")
        .when(F.col("processed"), "kept")
        .otherwise("not_chosen")
    )
    return features_df.select(*FEATURE_COLUMNS, status.alias("refresh_status"))


def publish_named_tables(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "trial",
    name: str = "named_features",
    **other_names: str,
) -> DataFrame:
    """Query the feature table, change feed and history by catalog name, after the initial load and after a refresh.

    ``other_names`` accepts optional ``feed_name`` and ``history_name`` overrides.
    """
    features_df, log_df = read_tables(
        spark, data_dir, "car_features", "search_responses"
    )
    warehouse = Warehouse.scratch(spark, namespace=namespace, name=name, **other_names)
    feature_table, feed_table, history_table = (
        f"`{'`.`'.join(full_name.split('.'))}`" for full_name in warehouse.catalog_names
    )

    def sync_and_query_tables(version: int) -> DataFrame:
        follow(warehouse.history, warehouse.features)
        return spark.sql(f"""
            SELECT {version}L AS table_version, {ID}, {NEWS}, feed_rows, history_rows, current_since
            FROM {feature_table}
            JOIN (SELECT {ID}, count(*) AS feed_rows FROM {feed_table} GROUP BY {ID}) USING ({ID})
            JOIN (SELECT {ID}, count(*) AS history_rows, max({START}) FILTER (WHERE {IS_CURRENT}) AS current_since
                  FROM {history_table} GROUP BY {ID}) USING ({ID})
        """)

    initial_df = sync_and_query_tables(
        warehouse.features.import_rows(features_df, version=1).version
    )
    update_commit = refresh.store_news(
        warehouse.features,
        responses.get_latest_news(log_df),
        timestamp_literal(RUN_TIME),
        RUN_TIME,
    )
    return initial_df.union(sync_and_query_tables(update_commit.version))


def live_search_refresh(
    spark: SparkSession, data_dir: str, service: SearchService | None = None
) -> DataFrame:
    """Run a refresh against the live, paid search service and return the feature table with call outcomes.

    By default, the service is configured from the session settings. The run does not start if they are missing.
    """
    service = service or HttpSearchService.from_settings(spark)
    warehouse = _create_warehouse_with_features(spark, data_dir)
    run = refresh.run_nightly(warehouse, service, utc_now())
    outcomes_df = responses.judged(warehouse.answers(run.run_id).read()).select(
        ID, "call_status", "outcome"
    )
    return warehouse.features.read().join(outcomes_df, ID)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest unsuccessful run and return each feature's response origin and current news."""
    runs_df, log_df = read_tables(spark, data_dir, "job_runs", "search_responses")
    stopped_run = get_last_unfinished_run(runs_df)
    if stopped_run is None:
        return records_to_df(spark, _RESUMED)
    warehouse = _create_warehouse_with_features(spark, data_dir)
    in_stopped_run = F.col("run_id") == stopped_run.run_id
    answer_log = warehouse.answers(stopped_run.run_id)
    answer_log.import_responses(log_df.where(in_stopped_run))
    refresh.run_nightly(
        warehouse,
        RecordedService(log_df.where(~in_stopped_run)),
        stopped_run.started_at,
        stopped_run.run_id,
    )

    origin = (
        F.when(F.col("attempt") == IMPORTED_ATTEMPT, "stored")
        .when(F.col("response_id").isNotNull(), "called")
        .otherwise("unanswered")
    )
    final_answers_df = responses.select_final_answers(answer_log.read()).withColumns(
        {"origin": origin, "updated": F.isnotnull("text")}
    )
    return warehouse.features.read().join(final_answers_df, ID).select(*_RESUMED.names)


def backfill_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all recorded runs and return each feature's version history.

    Stored responses are replayed, so no service calls are made.
    """
    warehouse = _create_warehouse_with_features(spark, data_dir)
    runs_df = refresh.backfill(
        warehouse, *read_tables(spark, data_dir, "job_runs", "search_responses")
    )
    history_df = warehouse.history.read().join(
        runs_df.withColumnRenamed(COMMIT_VERSION, START_VERSION), START_VERSION, "left"
    )
    # Each feature's window partition has at most one row per run.
    version_no = (
        F.row_number()
        .over(Window.partitionBy(ID).orderBy(START_VERSION))
        .cast("bigint")
    )
    return history_df.select(
        ID, version_no.alias("version_no"), "run_id", NEWS, START, END, IS_CURRENT
    )
