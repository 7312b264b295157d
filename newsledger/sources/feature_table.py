"""Versioned feature table with a change data feed."""

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.functions.payloads import has_required_fields
from newsledger.functions.times import timestamp_literal, utc_now
from newsledger.operators.feed import (
    NEW_VALUE_TYPES,
    apply_changes,
    is_change_type,
    get_current_snapshot,
    filter_versions_after,
)
from newsledger.schemas import (
    BIGINT,
    CHANGE_COLUMNS,
    CHANGE_TYPE,
    CHANGES_SCHEMA,
    COMMITS_SCHEMA,
    COMMIT_TIMESTAMP,
    DELETE,
    FEATURE_COLUMNS,
    FEATURES_SCHEMA,
    INSERT,
    POSTIMAGE,
    COMMIT_VERSION,
    schema,
)
from newsledger.sources.catalog import publish_view
from newsledger.sources.files import Folder
from newsledger.sources.inputs import records_to_df
from newsledger.sources.versioned import ROWS, Commit, Part, VersionedTable

COMMIT_LOG = schema(
    COMMITS_SCHEMA, inserted=BIGINT, updated=BIGINT, deleted=BIGINT, rows=BIGINT
)

# Validates a commit's staged snapshot, change feed and counts. Raising an exception aborts the commit.
CommitValidator = Callable[[DataFrame, DataFrame, Mapping[str, int]], None]

_FEED = "feed"


class ConstraintViolation(ValueError):
    """Raised when a commit would violate the table's NOT NULL constraint. Nothing is published."""


class FeatureTable(VersionedTable):
    """Table with one row per feature ID. Snapshots are derived from committed changes, keeping the two consistent.

    Each version is stored as plain Parquet. If ``views`` is set, every commit refreshes those two catalog views:
    the first for the snapshot and the second for the change feed.
    """

    def __init__(
        self, spark: SparkSession, path: str, views: tuple[str, str] | None = None
    ):
        super().__init__(spark, path)
        self._views = views

    def announce(self, commit: Commit) -> None:
        if self._views:
            publish_view(
                self.spark,
                self._views[0],
                FEATURES_SCHEMA,
                (commit.parts[ROWS], "true"),
            )
            publish_view(
                self.spark, self._views[1], CHANGES_SCHEMA, (self._feed(), "true")
            )

    def create(self, not_null: bool = True, at: datetime | None = None) -> Commit:
        """Create an empty table. Existing rows are deleted through the change feed, so consumers stay in sync."""
        base_commit = self.latest()
        if base_commit is None:
            return self.publish(
                None,
                "CREATE TABLE",
                {ROWS: Part.of(FEATURES_SCHEMA)},
                {"not_null": not_null, "rows": 0},
            )
        deletes_df = self.read(base_commit.version).withColumn(
            CHANGE_TYPE, F.lit(DELETE)
        )
        return self.commit(
            base_commit, deletes_df, "CREATE TABLE", at, {"not_null": not_null}
        )

    def import_rows(
        self, features: DataFrame, version: int = 0, at: datetime | None = None
    ) -> Commit:
        """Initialize from an existing table with no change feed. Rows sharing an ID must be exact duplicates.

        A single write serves as both the snapshot and the change feed's initial inserts.
        """
        inserts_df = (
            features.select(*FEATURE_COLUMNS)
            .to(FEATURES_SCHEMA)
            .distinct()
            .withColumn(CHANGE_TYPE, F.lit(INSERT))
        )
        feed_part, metrics = self.stage_measured(
            _add_commit_metadata(inserts_df, version, at), rows=F.count("*")
        )
        info = {
            "not_null": False,
            "inserted": metrics["rows"],
            "updated": 0,
            "deleted": 0,
            **metrics,
        }
        return self.publish(
            None,
            "IMPORT",
            {ROWS: Part.of(FEATURES_SCHEMA) + feed_part, _FEED: feed_part},
            info,
            version,
        )

    def adopt_feed(self, path: str, version: int) -> Commit:
        """Initialize from a complete change feed up to ``version``, referencing its Parquet files in place at ``path``."""
        feed_part = Part.of(CHANGES_SCHEMA, Folder(self.spark, path).path)
        snapshot_df = get_current_snapshot(
            filter_versions_after(self.load(feed_part), None, version)
        ).select(*FEATURE_COLUMNS)
        snapshot_part, metrics = self.stage_measured(snapshot_df, rows=F.count("*"))
        return self.publish(
            None,
            "ADOPT",
            {ROWS: snapshot_part, _FEED: feed_part},
            {"not_null": False, **metrics},
            version,
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        latest_version = self.head().version
        if version is None:
            version = latest_version
        elif version > latest_version:
            raise ValueError(
                f"version {version} does not exist; the latest is {latest_version}"
            )
        matching_commit = next(
            (
                commit
                for commit in self.commits(version - 1)
                if commit.version == version
            ),
            None,
        )
        if matching_commit is None:
            # Versions within an adopted feed or a backfill have no stored snapshot, so rebuild it from the feed.
            return get_current_snapshot(self.changes(up_to=version)).select(
                *FEATURE_COLUMNS
            )
        return self.load(matching_commit.parts[ROWS])

    def changes(self, after: int | None = None, up_to: int | None = None) -> DataFrame:
        """Read the change feed for versions in ``(after, up_to]``, without listing files from earlier commits."""
        return filter_versions_after(self.load(self._feed(after)), after, up_to)

    def commit_log(self) -> DataFrame:
        """Return one row per commit, with its change counts and the resulting table row count."""
        records = [
            {
                **commit.info,
                "commit_version": commit.version,
                "committed_at": datetime.fromisoformat(commit.committed_at),
                "operation": commit.operation,
            }
            for commit in self.commits()
        ]
        return records_to_df(self.spark, COMMIT_LOG, records)

    def commit_of_run(self, run_id: int) -> Commit | None:
        """Return the commit made by a refresh run, or ``None`` if it has not committed."""
        return next(
            (
                commit
                for commit in self.commits()
                if commit.info.get("run_id") == run_id
            ),
            None,
        )

    def commit(
        self,
        base_commit: Commit,
        changes_df: DataFrame,
        operation: str,
        at: datetime | None = None,
        info: Mapping[str, Any] | None = None,
        check: CommitValidator | None = None,
        **parts: Part,
    ) -> Commit:
        """Publish ``changes_df`` (feature columns and ``_change_type``) as the version after ``base_commit``.

        Changes must be valid against the base snapshot: no duplicates, inserts only for new IDs, and updates and
        deletes only for existing IDs.
        """
        version = base_commit.version + 1
        return self.commit_versions(
            base_commit,
            _add_commit_metadata(changes_df, version, at),
            version,
            operation,
            info,
            check,
            **parts,
        )

    def commit_versions(
        self,
        base_commit: Commit,
        feed_df: DataFrame,
        last_version: int,
        operation: str,
        info: Mapping[str, Any] | None = None,
        check: CommitValidator | None = None,
        **parts: Part,
    ) -> Commit:
        """Publish a change feed covering all versions after ``base_commit`` through ``last_version``. See ``commit``."""
        feed_part, counts = self.stage_measured(
            feed_df.select(*CHANGE_COLUMNS),
            inserted=F.count_if(is_change_type(INSERT)),
            updated=F.count_if(is_change_type(POSTIMAGE)),
            deleted=F.count_if(is_change_type(DELETE)),
            incomplete=F.count_if(
                is_change_type(*NEW_VALUE_TYPES)
                & ~has_required_fields(F.struct(*FEATURE_COLUMNS))
            ),
        )
        incomplete_count = counts.pop("incomplete")
        info = {"not_null": base_commit.info["not_null"], **counts, **(info or {})}
        if incomplete_count and info["not_null"]:
            raise ConstraintViolation(
                f"{incomplete_count} rows have nulls, which {self.path} refuses"
            )
        if counts["updated"] or counts["deleted"]:
            snapshot_df = apply_changes(
                self.load(base_commit.parts[ROWS]), self.load(feed_part)
            )
            snapshot_part, metrics = self.stage_measured(snapshot_df, rows=F.count("*"))
        else:
            snapshot_part = (
                base_commit.parts[ROWS] + feed_part
                if counts["inserted"]
                else base_commit.parts[ROWS]
            )
            metrics = {"rows": base_commit.info["rows"] + counts["inserted"]}
        if check:
            check(self.load(snapshot_part), self.load(feed_part), counts)
        return self.publish(
            base_commit,
            operation,
            {ROWS: snapshot_part, _FEED: feed_part, **parts},
            {**info, **metrics},
            last_version,
        )

    def _feed(self, after: int | None = None) -> Part:
        return sum(
            (
                commit.parts[_FEED]
                for commit in self.commits(after)
                if _FEED in commit.parts
            ),
            Part.of(CHANGES_SCHEMA),
        )


def _add_commit_metadata(
    changes_df: DataFrame, version: int, at: datetime | None
) -> DataFrame:
    return changes_df.withColumns(
        {
            COMMIT_VERSION: F.lit(version).cast("bigint"),
            COMMIT_TIMESTAMP: timestamp_literal(at or utc_now()),
        }
    )
