"""Nightly refresh: build the work list, call the search service for each id, update the table and sync the history."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.answers import TextSelector, first_text
from newsledger.functions.times import timestamp_literal
from newsledger.limits import Limits
from newsledger.operators.backfill import compute_backfill_changes
from newsledger.operators.calendars import build_run_timeline
from newsledger.operators.feed import is_change_type
from newsledger.operators.history import HistoryRules
from newsledger.operators.items import (
    FOUND,
    requests,
    resolve_parameters,
    prioritize_pending_items,
    work_list,
)
from newsledger.operators.quality import DataQualityError
from newsledger.operators.responses import (
    as_status_records,
    select_final_answers,
    get_latest_news,
    build_news_updates,
)
from newsledger.operators.skew import can_broadcast_pairs
from newsledger.plans.calls import ask
from newsledger.plans.history import follow
from newsledger.schemas import (
    ID,
    NEWS,
    POSTIMAGE,
    TASKS_SCHEMA,
    COMMIT_VERSION,
    select_fields,
)
from newsledger.services.base import SearchService
from newsledger.sources.feature_table import FeatureTable
from newsledger.sources.inputs import records_to_df
from newsledger.sources.run_log import (
    CUT_SHORT,
    SUCCESS,
    RunRecord,
    get_last_unfinished_run,
)
from newsledger.sources.versioned import ROWS, Commit, Part, VersionedTable
from newsledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WORK_LIST = "work_list"
BACKFILLED_RUNS = "runs"
PARAMETERS = select_fields(TASKS_SCHEMA, "item_param")

_WAITING = "waiting"

# A single id, an iterable of ids, or a DataFrame with an ``item_param`` column. Ids may be integers or strings.
FeatureSelection = int | str | Iterable[int | str] | DataFrame


@dataclass(frozen=True)
class RunOptions:
    """Configuration for a refresh run."""

    limits: Limits = Limits()
    #: Maximum number of attempts per item.
    attempts: int = 1
    #: Selects which text to use from an answer.
    pick_text: TextSelector = first_text
    history_rules: HistoryRules = HistoryRules()
    #: Ids with a ``score`` column. Higher scores are processed first.
    priorities: DataFrame | None = None
    #: Maximum fraction of unanswered items. Above it, the run fails before updating the table and can be resumed.
    max_unanswered: float = 1.0

    def __post_init__(self):
        if self.attempts < 1:
            raise ValueError("an item needs at least one attempt")


def run_nightly(
    warehouse: Warehouse,
    service: SearchService,
    run_time: datetime,
    run_id: int | None = None,
    options: RunOptions = RunOptions(),
    take_over: bool = False,
    chosen: FeatureSelection | None = None,
) -> RunRecord:
    """Refresh all features, or only those in ``chosen``. ``run_id`` defaults to ``run_time`` as YYYYMMDDHHMMSS.

    No call starts after ``limits.run_seconds``. A run that hits this limit commits the news fetched so far, and the
    next full run starts with the unprocessed ids.

    A run that succeeded or hit the time limit is not repeated. An interrupted run resumes: successful answers are
    reused, the table is updated at most once, and the history continues from its own watermark. ``take_over`` is
    needed only if the run's process died without recording a final state.
    """
    if run_id is None:
        run_id = int(f"{run_time:%Y%m%d%H%M%S}")
    existing_run = warehouse.runs.find(run_id)
    latest_commit = warehouse.features.latest()
    if existing_run and existing_run.result_state in (SUCCESS, CUT_SHORT):
        return existing_run
    start_version = (
        existing_run.table_version
        if existing_run
        else latest_commit and latest_commit.version
    )
    with warehouse.runs.running(run_id, run_time, take_over, start_version) as record:
        if chosen is not None and not warehouse.choice(run_id).latest():
            _publish_selection(
                warehouse.choice(run_id), chosen, warehouse.features.read()
            )
        update_commit = (
            warehouse.features.commit_of_run(run_id) if existing_run else None
        )
        update_commit = update_commit or _run_refresh(
            warehouse, service, record, options
        )
        history_commit = follow(
            warehouse.history, warehouse.features, options.history_rules
        )
        record.counts = {
            **{
                name: update_commit.info[name]
                for name in ("items", "asked", "unasked", "set_aside", "updated")
            },
            **warehouse.answers(run_id).totals(),
            **history_commit.info,
        }
    log.info("run %d ended as %s: %s", run_id, record.result_state, record.counts)
    return record


def resume_last_run(
    warehouse: Warehouse, service: SearchService, options: RunOptions = RunOptions()
) -> RunRecord | None:
    """Resume the last interrupted run, even if later runs have ended. First make sure its process is no longer running.

    Features modified in the meantime are skipped. If there is no run to resume, return the latest record unchanged.
    """
    unfinished_run = get_last_unfinished_run(
        warehouse.runs.read().where(F.col("result_state") != CUT_SHORT)
    )
    if unfinished_run is None:
        return next(warehouse.runs.records(), None)
    run_time = datetime.fromisoformat(
        warehouse.runs.find(unfinished_run.run_id).run_time
    )
    return run_nightly(
        warehouse, service, run_time, unfinished_run.run_id, options, take_over=True
    )


def _publish_selection(
    table: VersionedTable, chosen: FeatureSelection, features: DataFrame
) -> None:
    """Store each parameter's lookup result, so a resumed run can reuse the ids and users can inspect unresolved ones."""
    if not isinstance(chosen, DataFrame):
        values = [chosen] if isinstance(chosen, int | str) else chosen
        chosen = records_to_df(
            table.spark, PARAMETERS, [{"item_param": str(value)} for value in values]
        )
    unresolved_count = F.count_if(F.col("lookup_status") != FOUND)
    part, counts = table.stage_measured(
        resolve_parameters(chosen, features), set_aside=unresolved_count
    )
    if counts["set_aside"]:
        log.warning(
            "%d parameters name no feature; they are listed in %s",
            counts["set_aside"],
            table.path,
        )
    table.publish(None, "CREATE", {ROWS: part}, counts)


def _run_refresh(
    warehouse: Warehouse, service: SearchService, run: RunRecord, options: RunOptions
) -> Commit:
    run_time = datetime.fromisoformat(run.run_time)
    table = warehouse.features
    items_table = warehouse.table(WORK_LIST)
    answer_log = warehouse.answers(run.run_id)
    base = table.head()
    selection = warehouse.choice(run.run_id).latest()
    features = _get_features_to_refresh(table, base, run, selection)
    carryover_parts = {} if selection else _get_carryover_parts(table, options)
    priorities = (
        table.load(carryover_parts[_WAITING]) if carryover_parts else options.priorities
    )
    item_count = publish_work_list(
        items_table, features, base.info["rows"], priorities
    ).info["items"]

    next_attempt = answer_log.totals()["attempt"] + 1
    attempts = range(next_attempt, next_attempt + options.attempts)
    ask(
        answer_log,
        requests(items_table.read(), features, run.run_id),
        service,
        options.limits,
        attempts,
        time_limited=True,
    )

    item_answers = select_final_answers(answer_log.read(), options.pick_text).join(
        items_table.read(), ID, "left_semi"
    )
    staged, counts = answer_log.stage_measured(
        item_answers, asked=F.count("*"), unanswered=F.count_if("failed")
    )
    final_answers = answer_log.load(staged)
    has_news = F.col("text").isNotNull()
    warehouse.statuses(run.run_id).replace(
        as_status_records(final_answers, has_news), file_format="json"
    )
    if counts["unanswered"] > options.max_unanswered * counts["asked"]:
        raise DataQualityError(
            f"{counts['unanswered']} of {counts['asked']} items stayed unanswered"
        )
    if counts["asked"] < item_count and not selection:
        carryover_parts = {
            _WAITING: table.stage(
                prioritize_pending_items(items_table.read(), final_answers, item_count)
            )
        }
    info = {
        "run_id": run.run_id,
        "all_features": not selection,
        "items": item_count,
        "asked": counts["asked"],
        "unasked": item_count - counts["asked"],
        "set_aside": selection.info["set_aside"] if selection else 0,
    }
    return store_news(
        table,
        final_answers.where(has_news),
        timestamp_literal(run_time),
        run_time,
        info,
        **carryover_parts,
    )


def _get_features_to_refresh(
    table: FeatureTable, base: Commit, run: RunRecord, selection: Commit | None
) -> DataFrame:
    features = table.read(base.version)
    if selection:
        selected_ids = (
            table.load(selection.parts[ROWS])
            .where(F.col("lookup_status") == FOUND)
            .select(ID)
        )
        features = features.join(selected_ids, ID, "left_semi")
    if run.table_version is not None and run.table_version < base.version:
        features = features.join(
            table.changes(run.table_version).select(ID).distinct(), ID, "left_anti"
        )
    return features


def _get_carryover_parts(table: FeatureTable, options: RunOptions) -> dict[str, Part]:
    """Return the item order committed by the last full run. ``options.priorities`` applies only once no items are pending."""
    last_full_run = next(
        (commit for commit in table.commits() if commit.info.get("all_features")), None
    )
    use_carryover = (
        last_full_run
        and _WAITING in last_full_run.parts
        and (last_full_run.info["unasked"] or options.priorities is None)
    )
    return {_WAITING: last_full_run.parts[_WAITING]} if use_carryover else {}


def publish_work_list(
    table: VersionedTable,
    features: DataFrame,
    row_count: int | None = None,
    priorities: DataFrame | None = None,
) -> Commit:
    """Overwrite the work list. The commit's ``info`` holds the item count and the minimum and maximum id."""
    base = table.latest()
    staged, info = table.stage_measured(
        work_list(features, row_count, priorities),
        items=F.count("*"),
        lowest_id=F.min(ID),
        highest_id=F.max(ID),
    )
    log.info("work list: %s", info)
    return table.publish(base, "REPLACE", {ROWS: staged}, info)


def store_news(
    table: FeatureTable,
    news: DataFrame,
    updated_at: Column,
    at: datetime | None = None,
    info: dict | None = None,
    **parts: Part,
) -> Commit:
    """Write each id's ``text`` to the table as one version, published only after the updated rows are read back."""
    base = table.head()
    changes = build_news_updates(table.read(base.version), news, updated_at)
    commit = table.commit(
        base, changes, "UPDATE", at, info, _verify_written_news, **parts
    )
    log.info("version %d updated %d features", commit.version, commit.info["updated"])
    return commit


def _verify_written_news(
    rows: DataFrame, feed: DataFrame, counts: Mapping[str, int]
) -> None:
    """Verify the written rows against the feed's postimages, joining on id and news hash to avoid shuffling text."""
    actual, expected = (
        df.select(ID, F.xxhash64(NEWS).alias("news"))
        for df in (rows, feed.where(is_change_type(POSTIMAGE)))
    )
    if can_broadcast_pairs(rows.sparkSession, counts["updated"]):
        expected = F.broadcast(expected)
    matched_count = actual.join(expected, expected.columns, "left_semi").count()
    if matched_count != counts["updated"]:
        raise DataQualityError(
            f"{counts['updated']} rows were updated, but {matched_count} were read back"
        )


def apply_responses(
    table: FeatureTable, status_table: VersionedTable, responses: DataFrame
) -> Commit:
    """Update each feature with its latest accepted text from ``responses``, timestamped with the call's ``finished_at``.

    ``status_table`` is overwritten with one record per feature in the table.
    """
    commit = store_news(table, get_latest_news(responses), F.col("finished_at"))
    updated = (
        table.changes(commit.version - 1, commit.version)
        .where(is_change_type(POSTIMAGE))
        .select(ID, COMMIT_VERSION)
    )
    status_table.replace(
        table.read(commit.version)
        .join(updated, ID, "left")
        .select(
            ID,
            F.lit(True).alias("processed"),
            F.col(COMMIT_VERSION).isNotNull().alias("updated"),
            F.lit(commit.committed_at).alias("timestamp"),
        ),
        file_format="json",
    )
    return commit


def backfill(warehouse: Warehouse, runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Replay recorded runs from their stored answers, one table version per run, and sync the history.

    Runs that were already backfilled are skipped. Return all replayed runs with their versions.
    """
    table = warehouse.features
    follow(warehouse.history, table)
    base = table.head()
    already_backfilled = next(
        filter(None, (commit.parts.get(BACKFILLED_RUNS) for commit in table.commits())),
        None,
    )
    if already_backfilled:
        runs = runs.join(table.load(already_backfilled), "run_id", "left_anti")
    run_versions = build_run_timeline(runs).select(
        "run_id", "started_at", (F.col("slot") + base.version).alias(COMMIT_VERSION)
    )
    staged, counts = table.stage_measured(run_versions, runs=F.count("*"))
    all_backfilled = already_backfilled + staged if already_backfilled else staged
    if counts["runs"]:
        feed = compute_backfill_changes(
            table.read(base.version), responses, run_versions
        )
        table.commit_versions(
            base,
            feed,
            base.version + counts["runs"],
            "BACKFILL",
            **{BACKFILLED_RUNS: all_backfilled},
        )
        follow(warehouse.history, table)
    return table.load(all_backfilled)
