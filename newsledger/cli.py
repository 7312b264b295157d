"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsledger import queries
from newsledger.functions.answers import first_text, last_text
from newsledger.functions.times import utc_now
from newsledger.limits import Limits
from newsledger.operators.history import HistoryRules
from newsledger.operators.items import get_feature_by_id
from newsledger.plans import corrections, history, loading, refresh
from newsledger.plans.checks import check_warehouse
from newsledger.schemas import (
    CATALOG_SCHEMA,
    EXPORTS_SCHEMA,
    FEATURES_SCHEMA,
    PRIORITIES_SCHEMA,
    RESPONSES_SCHEMA,
    RUNS_SCHEMA,
)
from newsledger.services.base import SearchService
from newsledger.services.http import HttpSearchService
from newsledger.services.recorded import RecordedService
from newsledger.session import get_or_create_session
from newsledger.sources.inputs import read_files
from newsledger.sources.versioned import Commit
from newsledger.sources.warehouse import Warehouse
from newsledger.streaming import runner
from newsledger.streaming.digest import UpdateDigest
from newsledger.streaming.history import StreamedHistory
from newsledger.streaming.mirror import TableMirror
from newsledger.streaming.responses import CallHealth, LiveFeatureTable, UnansweredTasks

SINKS = {
    "streamed_history": StreamedHistory,
    "mirror": TableMirror,
    "digest": UpdateDigest,
    "live": LiveFeatureTable,
    "call_health": CallHealth,
    "unanswered": UnansweredTasks,
}

Result = DataFrame | Commit | dict


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result. Job exceptions propagate, so the process exits with a nonzero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newsledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session(dict(args.conf))
    target = (
        Warehouse(spark, args.warehouse, args.namespace, args.table)
        if "warehouse" in args
        else spark
    )
    _output_result(args.job(target, args), args)


def _output_result(result: Result, args: Namespace) -> None:
    if isinstance(result, Commit):
        result = {
            "version": result.version,
            "operation": result.operation,
            **result.info,
        }
    if isinstance(result, dict):
        print(json.dumps(result))
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _setup(warehouse: Warehouse, args: Namespace) -> Result:
    """Overwrite the feature table with seed data from a manufacturer catalog."""
    return {
        "rows": loading.seed_feature_table(
            warehouse,
            _read(warehouse, args.catalog, CATALOG_SCHEMA),
            args.time,
            args.seed,
        )
    }


def _import(warehouse: Warehouse, args: Namespace) -> Result:
    """Initialize a warehouse from an existing feature table and, optionally, its history table."""
    commit = warehouse.features.import_rows(
        _read(warehouse, args.features, FEATURES_SCHEMA), at=args.time
    )
    if args.history:
        warehouse.history.adopt(args.history, commit.version)
    return commit


def _load_uploads(warehouse: Warehouse, args: Namespace) -> Result:
    """Append valid uploads from a directory of JSON Lines files and quarantine invalid ones."""
    return loading.load_uploads(warehouse.features, args.landing)


def _merge_exports(warehouse: Warehouse, args: Namespace) -> Result:
    """Upsert exported features, overwriting existing rows only when the export has newer news."""
    return loading.merge_exports(
        warehouse.features, _read(warehouse, args.exports, EXPORTS_SCHEMA)
    )


def _refresh(warehouse: Warehouse, args: Namespace) -> Result:
    """Run the nightly refresh: list the ids, call the search service, then update the table and its history."""
    service = _build_search_service(warehouse, args)
    options = _build_run_options(warehouse, args)
    selected_ids = (
        warehouse.spark.read.text(args.ids_from).toDF("item_param")
        if args.ids_from
        else args.ids
    )
    return asdict(
        refresh.run_nightly(
            warehouse, service, args.time, options=options, chosen=selected_ids
        )
    )


def _resume(warehouse: Warehouse, args: Namespace) -> Result:
    """Resume the last interrupted run after its process exits, reusing stored responses to avoid repeat charges."""
    record = refresh.resume_last_run(
        warehouse,
        _build_search_service(warehouse, args),
        _build_run_options(warehouse, args),
    )
    return asdict(record) if record else {}


def _backfill(warehouse: Warehouse, args: Namespace) -> Result:
    """Replay recorded runs from their stored responses without calling the service."""
    refresh.backfill(
        warehouse,
        _read(warehouse, args.runs, RUNS_SCHEMA),
        _read(warehouse, args.responses, RESPONSES_SCHEMA),
    )
    return warehouse.history.head()


def _extend_history(warehouse: Warehouse, args: Namespace) -> Result:
    """Update the history table to the latest version of the feature table."""
    return history.follow(
        warehouse.history, warehouse.features, _build_history_rules(args)
    )


def _rebuild_history(warehouse: Warehouse, args: Namespace) -> Result:
    """Rebuild the history table by replaying the feature table's full change feed."""
    return history.rebuild(
        warehouse.history, warehouse.features.changes(), _build_history_rules(args)
    )


def _resync_history(warehouse: Warehouse, args: Namespace) -> Result:
    """Reconcile the current history rows with the feature table after it has been reloaded."""
    version = warehouse.features.head().version
    return history.resync_after_reload(
        warehouse.history, warehouse.features.read(version), version, args.time
    )


def _repair_history(warehouse: Warehouse, args: Namespace) -> Result:
    """Repair the history table and publish the result if it passes all checks."""
    return history.repair(warehouse.history)


def _restore(warehouse: Warehouse, args: Namespace) -> Result:
    """Restore the feature table to an earlier version in a single new commit."""
    return corrections.restore(warehouse.features, args.version)


def _revert_void_news(warehouse: Warehouse, args: Namespace) -> Result:
    """Revert blank or placeholder news to the last valid value."""
    return corrections.revert_void_news(warehouse.features)


def _check(warehouse: Warehouse, args: Namespace) -> Result:
    """Validate the feature and history tables, failing if they are invalid or inconsistent."""
    check_warehouse(warehouse)
    return {"passed": True}


def _stream(warehouse: Warehouse, args: Namespace) -> Result:
    """Stream logs from an inbox directory into a sink table."""
    sink = SINKS[args.sink](warehouse.spark, warehouse.path(args.sink))
    if isinstance(sink, LiveFeatureTable):
        sink.start_from(warehouse.features.read())
    runner.start(sink, args.inbox, args.every, args.files_per_batch).awaitTermination()
    return sink.read()


def _show(warehouse: Warehouse, args: Namespace) -> Result:
    """Show the current row for a feature."""
    return get_feature_by_id(warehouse.features.read(), args.id)


def _sql(warehouse: Warehouse, args: Namespace) -> Result:
    """Run Spark SQL over the views TABLE and TABLE_history, _changes, _commits, _runs and _calls."""
    warehouse.register()
    warehouse.create_views()
    return warehouse.spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> Result:
    """Run a predefined query over a directory of input tables."""
    return queries.discover_queries()[args.name](spark, args.data_dir)


def _read(warehouse: Warehouse, path: str, schema: StructType) -> DataFrame:
    return read_files(warehouse.spark, [path], schema)


def _build_search_service(warehouse: Warehouse, args: Namespace) -> SearchService:
    if args.recorded:
        return RecordedService(_read(warehouse, args.recorded, RESPONSES_SCHEMA))
    return HttpSearchService.from_settings(warehouse.spark)


def _build_history_rules(args: Namespace) -> HistoryRules:
    return HistoryRules(
        close_deleted=not args.ignore_deletes, gapless_keys=args.gapless_keys
    )


def _build_run_options(warehouse: Warehouse, args: Namespace) -> refresh.RunOptions:
    return refresh.RunOptions(
        limits=Limits(
            **{limit.name: getattr(args, limit.name) for limit in fields(Limits)}
        ),
        attempts=args.attempts,
        pick_text=last_text if args.last_text else first_text,
        history_rules=_build_history_rules(args),
        priorities=(
            _read(warehouse, args.priorities, PRIORITIES_SCHEMA)
            if args.priorities
            else None
        ),
        max_unanswered=args.max_unanswered,
    )


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    parsers = {
        name: ArgumentParser(add_help=False)
        for name in ("warehouse", "time", "rules", "calls", "rows")
    }
    add = parsers["warehouse"].add_argument
    add("warehouse", help="the folder that holds the tables")
    add("--namespace", default=Warehouse.namespace)
    add("--table", default=Warehouse.name)
    add = parsers["time"].add_argument
    add(
        "--time",
        type=_parse_utc_timestamp,
        default=utc_now(),
        help="in ISO form, UTC unless it has a zone; default: now",
    )
    add = parsers["rules"].add_argument
    add(
        "--ignore-deletes",
        action="store_true",
        help="leave the history rows of deleted features open",
    )
    add(
        "--gapless-keys",
        action="store_true",
        help="count surrogate keys up without gaps, for one more shuffle",
    )
    add = parsers["calls"].add_argument
    add(
        "--recorded",
        metavar="PATH",
        help="answer from this log of calls instead of the real service",
    )
    add("--attempts", type=int, default=1, help="the calls that a failing item gets")
    add(
        "--max-unanswered",
        type=float,
        default=1.0,
        metavar="SHARE",
        help="fail if more items get no answer",
    )
    add(
        "--priorities",
        metavar="PATH",
        help="ask in the order of this output of the query prioritized_work_list",
    )
    add(
        "--last-text",
        action="store_true",
        help="take an answer's last text instead of its first",
    )
    for limit in fields(Limits):
        add(
            f"--{limit.name.replace('_', '-')}",
            type=int,
            default=limit.default,
            help="default: %(default)s",
        )
    add = parsers["rows"].add_argument
    add(
        "--output",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    add("--rows", type=int, default=20, help="the rows to show without --output")
    return parsers


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="newsledger", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, job: Callable[..., Result], *option_groups: str
    ) -> Callable:
        parents = [parent_parsers[group] for group in option_groups]
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add = add_command("setup", _setup, "warehouse", "time")
    add("catalog")
    add("--seed", type=int, default=0)
    add = add_command("import", _import, "warehouse", "time")
    add("features")
    add("--history", metavar="PATH")
    add = add_command("load-uploads", _load_uploads, "warehouse")
    add("landing")
    add = add_command("merge-exports", _merge_exports, "warehouse")
    add("exports")
    add = add_command("refresh", _refresh, "warehouse", "time", "calls", "rules")
    add("--ids", nargs="+", metavar="ID", help="refresh only these features")
    add(
        "--ids-from",
        metavar="PATH",
        help="refresh only the features in these text files, one id per line",
    )
    add_command("resume", _resume, "warehouse", "calls", "rules")
    add = add_command("backfill", _backfill, "warehouse")
    add("runs")
    add("responses")
    add_command("extend-history", _extend_history, "warehouse", "rules")
    add_command("rebuild-history", _rebuild_history, "warehouse", "rules")
    add_command("resync-history", _resync_history, "warehouse", "time")
    add_command("repair-history", _repair_history, "warehouse")
    add = add_command("restore", _restore, "warehouse")
    add("version", type=int)
    add_command("revert-void-news", _revert_void_news, "warehouse")
    add_command("check", _check, "warehouse")
    add = add_command("stream", _stream, "warehouse", "rows")
    add("sink", choices=SINKS)
    add("inbox", help="a folder with one subfolder per log")
    add(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; without it, stop when the inbox is used up",
    )
    add("--files-per-batch", type=int)
    add = add_command("show", _show, "warehouse", "rows")
    add("id", type=int)
    add = add_command("sql", _sql, "warehouse", "rows")
    add("statement")
    add = add_command("query", _query, "rows")
    add(
        "name",
        choices=queries.discover_queries(),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("data_dir")
    return parser
