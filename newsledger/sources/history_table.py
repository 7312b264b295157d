"""Storage for the SCD Type 2 history table."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.operators.history_reads import (
    count_rows_per_feature,
    summary_aggregates,
)
from newsledger.operators.skew import prefilter_by_keys
from newsledger.schemas import (
    BIGINT,
    HISTORY_SCHEMA,
    HISTORY_CHANGE,
    ID,
    INSERT,
    IS_CURRENT,
    PREIMAGE,
    SURROGATE_KEY,
    TEXT,
    schema,
)
from newsledger.sources.buckets import BUCKET, Buckets
from newsledger.sources.catalog import publish_view
from newsledger.sources.files import Folder
from newsledger.sources.versioned import Commit, Part, VersionedTable

STORED_HISTORY_SCHEMA = schema(HISTORY_SCHEMA, start_version=BIGINT)
HISTORY_FEED_SCHEMA = schema(HISTORY_SCHEMA, history_change=TEXT)
STAT_NAMES = (
    "total_records",
    "unique_features",
    "current_records",
    "historical_records",
    "max_surrogate_key",
)

# Commit part names.
OPEN = "open"
CLOSED = "closed"
CHANGES = "changes"
IDS = "ids"
# Values of the "state" partition column, in addition to CLOSED.
_KEPT = "kept"
_OPENED = "opened"
_REPLACED = "replaced"
_CREATE = "CREATE"
_NOT_CURRENT = f"{IS_CURRENT} IS NOT TRUE"
_EMPTY_PARTS = {
    OPEN: Part.of(STORED_HISTORY_SCHEMA),
    CLOSED: Part.of(STORED_HISTORY_SCHEMA),
    IDS: Part.of(schema(core_feature_id=BIGINT)),
}
_EMPTY_STATS = dict.fromkeys(STAT_NAMES, 0)


@dataclass(frozen=True)
class StagedHistory:
    """A history snapshot that has been written but not yet committed."""

    base: Commit | None
    parts: dict[str, Part]
    info: dict[str, Any]

    @property
    def row_folders(self) -> list[str]:
        return self.parts[OPEN].folders + self.parts[CLOSED].folders


class HistoryTable(VersionedTable):
    """An SCD Type 2 table with open rows bucketed by ID. Closed rows are written once and not read by later runs.

    Each commit's ``info`` holds the statistics in ``STAT_NAMES`` and ``source_version``, the last source table
    version processed, so data and progress are committed atomically. If ``view`` is set, every commit is
    exposed in the catalog under that name.
    """

    def __init__(self, spark: SparkSession, path: str, view: str | None = None):
        super().__init__(spark, path)
        self._view = view

    def announce(self, commit: Commit) -> None:
        if self._view:
            sources = (commit.parts[OPEN], IS_CURRENT), (
                commit.parts[CLOSED],
                _NOT_CURRENT,
            )
            publish_view(self.spark, self._view, HISTORY_SCHEMA, *sources)

    def create(self) -> Commit:
        """Create an empty table if it does not exist."""
        return self.latest() or self.publish(
            None, _CREATE, _EMPTY_PARTS, {"source_version": None, **_EMPTY_STATS}
        )

    def adopt(self, path: str, source_version: int | None = None) -> Commit:
        """Initialize the table from an existing Parquet history at ``path``, without copying or modifying it."""
        existing_part = Part.of(STORED_HISTORY_SCHEMA, Folder(self.spark, path).path)
        ids_part, metrics = self.stage_measured(
            count_rows_per_feature(self.load(existing_part)), **summary_aggregates()
        )
        parts = {
            OPEN: existing_part,
            CLOSED: existing_part,
            IDS: _EMPTY_PARTS[IDS] + ids_part,
        }
        stats = {name: value or 0 for name, value in metrics.items()}
        return self.publish(
            None, "ADOPT", parts, {"source_version": source_version, **stats}
        )

    def is_loaded(self) -> bool:
        """Return whether the initial load has been committed, even if it had no rows."""
        commit = self.latest()
        return commit is not None and commit.operation != _CREATE

    def read(self, snapshot: Commit | StagedHistory | None = None) -> DataFrame:
        """Read all rows of a committed or staged snapshot, defaulting to the latest commit."""
        snapshot = snapshot or self.head()
        if snapshot.parts[CLOSED] == snapshot.parts[OPEN]:
            return self.load(snapshot.parts[OPEN])
        return self.closed_rows(snapshot).unionByName(self.open_rows(snapshot))

    def closed_rows(self, snapshot: Commit | StagedHistory) -> DataFrame:
        return self.load(snapshot.parts[CLOSED]).where(_NOT_CURRENT)

    def open_rows(
        self,
        snapshot: Commit | StagedHistory | None = None,
        affected_buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read current rows from at least ``affected_buckets`` (default: all), without scanning the closed part."""
        return self.load(
            self._open_folders(snapshot or self.head(), affected_buckets)[0]
        ).where(IS_CURRENT)

    def changes(self, after: int = 0) -> DataFrame:
        """Return the history table's change feed for versions greater than ``after``, for downstream replicas."""
        feed = Part.of(HISTORY_FEED_SCHEMA)
        for commit in self.commits(after):
            if CHANGES not in commit.parts:
                raise ValueError(
                    f"version {commit.version} ({commit.operation}) replaced the table; read it anew"
                )
            feed += commit.parts[CHANGES]
        return self.load(feed)

    def stage_increment(
        self,
        base: Commit,
        merged_df: DataFrame,
        source_version: int | None,
        affected_buckets: Collection[int] | None = None,
    ) -> StagedHistory:
        """Stage the merge result for the ``open_rows`` of ``affected_buckets``. Table and feed share one write."""
        retained_parts = {
            **base.parts,
            OPEN: self._open_folders(base, affected_buckets)[1],
        }
        parts, stats = self._stage_onto(
            retained_parts, base.info, merged_df, self._next_buckets(base)
        )
        return StagedHistory(base, parts, {"source_version": source_version, **stats})

    def stage_whole(
        self, base: Commit | None, df: DataFrame, source_version: int | None
    ) -> StagedHistory:
        """Stage a full overwrite of the table, using the session's configured bucket count."""
        inserts_df = df.withColumn(HISTORY_CHANGE, F.lit(INSERT))
        parts, stats = self._stage_onto(
            _EMPTY_PARTS, _EMPTY_STATS, inserts_df, Buckets.of(self.spark)
        )
        del parts[CHANGES]
        return StagedHistory(base, parts, {"source_version": source_version, **stats})

    def commit(self, staged: StagedHistory, operation: str, **parts: Part) -> Commit:
        """Commit a staged snapshot with any additional ``parts``, such as quarantined rows."""
        return self.publish(
            staged.base, operation, {**staged.parts, **parts}, staged.info
        )

    def _open_folders(
        self, snapshot: Commit | StagedHistory, affected_buckets: Collection[int] | None
    ) -> tuple[Part, Part]:
        """Split the open-row folders into those to rewrite and those to retain. Rebucketing rewrites all of them."""
        buckets = Buckets.of(self.spark, snapshot)
        if affected_buckets is None or buckets != self._next_buckets(snapshot):
            affected_buckets = range(buckets.count)
        return buckets.split(snapshot.parts[OPEN], affected_buckets)

    def _next_buckets(self, snapshot: Commit | StagedHistory) -> Buckets:
        return Buckets.of(self.spark, snapshot).grown_for(
            self.spark, snapshot.info["current_records"]
        )

    def _stage_onto(
        self,
        parts: dict[str, Part],
        stats: dict[str, Any],
        df: DataFrame,
        buckets: Buckets,
    ) -> tuple[dict[str, Part], dict[str, int]]:
        """Stage ``df`` on top of the retained ``parts`` and return the updated parts and statistics."""
        change_type = F.col(HISTORY_CHANGE)
        is_current = F.col(IS_CURRENT)
        state = (
            F.when(change_type.isNull(), _KEPT)
            .when(change_type == PREIMAGE, _REPLACED)
            .when(is_current, _OPENED)
        )
        state = state.otherwise(CLOSED)
        bucket = F.when(state.isin(_KEPT, _OPENED), buckets.of_key(ID)).otherwise(0)
        staged, metrics = self.stage_measured(
            df.withColumns({"state": state, BUCKET: bucket}),
            ["state", BUCKET],
            inserted=F.count_if(change_type == INSERT),
            last_key=F.greatest(
                F.max(SURROGATE_KEY), F.lit(stats["max_surrogate_key"])
            ),
            **{
                name: F.count_if(state == name) for name in (_OPENED, CLOSED, _REPLACED)
            },
        )
        unchanged, opened, closed, replaced = (
            self.subfolders(self.partition(staged, "state", name))
            for name in (_KEPT, _OPENED, CLOSED, _REPLACED)
        )
        changes = Part.of(HISTORY_FEED_SCHEMA) + opened + closed + replaced
        new_ids, new_id_count = self._stage_new_ids(
            parts[IDS], changes, metrics["inserted"]
        )
        new_parts = {
            OPEN: parts[OPEN] + unchanged + opened,
            CLOSED: parts[CLOSED] + closed,
            CHANGES: changes,
            IDS: parts[IDS] + new_ids if new_id_count else parts[IDS],
        }
        return new_parts, {
            "rows_opened": metrics["inserted"],
            "rows_closed": metrics[CLOSED],
            "total_records": stats["total_records"] + metrics["inserted"],
            "unique_features": stats["unique_features"] + new_id_count,
            "current_records": stats["current_records"]
            + metrics[_OPENED]
            - metrics[_REPLACED],
            "historical_records": stats["historical_records"] + metrics[CLOSED],
            "max_surrogate_key": metrics["last_key"],
            "buckets": buckets.count,
        }

    def _stage_new_ids(
        self, existing_ids: Part, changes: Part, insert_count: int
    ) -> tuple[Part, int]:
        """Stage and count first-seen IDs. Only IDs that had no open row are checked against ``existing_ids``."""
        only_inserts = F.bool_and(F.col(HISTORY_CHANGE) == INSERT).alias("only_inserts")
        ids_df = (
            self.load(changes)
            .groupBy(ID)
            .agg(only_inserts)
            .where("only_inserts")
            .select(ID)
        )
        if existing_ids.folders:
            ids_df = ids_df.join(
                prefilter_by_keys(self.load(existing_ids), ids_df, insert_count),
                ID,
                "left_anti",
            )
        staged, metrics = self.stage_measured(ids_df, ids=F.count("*"))
        return staged, metrics["ids"]
