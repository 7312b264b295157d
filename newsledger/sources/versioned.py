"""Atomic commits on top of plain Parquet writes.

A job stages its output in new folders that are invisible to readers, then publishes one small commit record
that references them. Readers always see a complete snapshot: the previous version or, once committed, the new one.
Nothing is overwritten or deleted, so a job that fails at any point can safely be rerun.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain, takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsledger.functions.times import utc_now
from newsledger.sources.files import Folder, observe_metrics, unique_name
from newsledger.sources.inputs import read_files

ROWS = "rows"
QUARANTINE = "quarantine"
# The commit record marks a write as complete, so no _SUCCESS file is needed.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

Partitioning = str | Sequence[str] | None


class CommitConflict(RuntimeError):
    """Another writer has committed since this job's base version."""


class TableNotFound(LookupError):
    """No commit exists at the table's path."""


@dataclass(frozen=True)
class Part:
    """Folders that are read as one dataset, such as a table's data or its quarantined rows."""

    schema: dict
    folders: list[str] = field(default_factory=list)
    file_format: str = "parquet"

    @classmethod
    def of(cls, schema: StructType, *folders: str) -> "Part":
        """Create a part from Parquet ``folders``. Parts added to it are also read with ``schema``."""
        return cls(schema.jsonValue(), list(folders))

    def __add__(self, other: "Part") -> "Part":
        return Part(self.schema, self.folders + other.folders, self.file_format)


@dataclass(frozen=True)
class Commit:
    """A committed snapshot. ``sequence`` numbers commits from 0; ``version`` may start higher or have gaps."""

    sequence: int
    version: int
    operation: str
    committed_at: str
    writer: str
    parts: dict[str, Part]
    info: dict[str, Any]


class VersionedTable:
    """A table stored as a folder with data under ``data/`` and commit records under ``log/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def latest(self) -> Commit | None:
        """Return the latest commit, if any. The sequence has no gaps, so exponential search avoids listing the log."""

        def is_missing(sequence: int) -> bool:
            return not self._folder.exists(_commit_record_path(sequence))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        commit_count = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        return self._commit(commit_count - 1) if commit_count else None

    def head(self) -> Commit:
        """Return the latest commit, or raise ``TableNotFound`` if there is none."""
        commit = self.latest()
        if commit is None:
            raise TableNotFound(f"no table has been published at {self.path}")
        return commit

    def commits(self, after: int | None = None) -> Iterator[Commit]:
        """Lazily read the commits with a version greater than ``after`` (default: all), newest first."""
        latest = self.latest()
        commits = (
            chain([latest], map(self._commit, reversed(range(latest.sequence))))
            if latest
            else ()
        )
        return takewhile(
            lambda commit: after is None or commit.version > after, commits
        )

    def read(self) -> DataFrame:
        """Read the table at the latest commit."""
        return self.read_part(ROWS)

    def read_part(self, name: str) -> DataFrame:
        """Read the named part of the latest commit."""
        return self.load(self.head().parts[name])

    def load(self, part: Part) -> DataFrame:
        """Read a committed or staged part."""
        schema = StructType.fromJson(part.schema)
        df = read_files(self.spark, part.folders, schema, part.file_format)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def stage(
        self,
        rows: DataFrame,
        partition_by: Partitioning = None,
        file_format: str = "parquet",
    ) -> Part:
        """Write ``rows`` to a new folder that is not yet visible to readers."""
        folder = f"{self.path}/data/{unique_name()}"
        rows.write.save(
            folder, file_format, partitionBy=partition_by, **_NO_SUCCESS_FILE_OPTIONS
        )
        return Part(rows.schema.jsonValue(), [folder], file_format)

    def stage_measured(
        self,
        rows: DataFrame,
        partition_by: Partitioning = None,
        /,
        **aggregates: Column,
    ) -> tuple[Part, dict[str, Any]]:
        """Stage ``rows`` and compute ``aggregates`` as observed metrics during the write."""
        observed_df, observation = observe_metrics(rows, aggregates)
        return self.stage(observed_df, partition_by), observation.get

    def subfolders(self, staged: Part) -> Part:
        """Expand a staged, partitioned part into its partition folders."""
        prefix = f"{self.path}/"
        entries = [
            (root, name)
            for root in staged.folders
            for name in self._folder.list(root.removeprefix(prefix))
        ]
        return Part(
            staged.schema, [f"{root}/{name}" for root, name in entries if "=" in name]
        )

    def partition(self, staged: Part, column: str, value: str | int) -> Part:
        """Return the ``column=value`` partition of a staged part. ``value`` must not require path escaping."""
        (root,) = staged.folders
        folder = f"{root}/{column}={value}"
        partition_exists = self._folder.exists(folder.removeprefix(f"{self.path}/"))
        fields = [entry for entry in staged.schema["fields"] if entry["name"] != column]
        return Part(
            {**staged.schema, "fields": fields}, [folder] if partition_exists else []
        )

    def publish(
        self,
        base: Commit | None,
        operation: str,
        parts: Mapping[str, Part],
        info: Mapping[str, Any] | None = None,
        version: int | None = None,
    ) -> Commit:
        """Commit ``parts`` as the new snapshot. Raise ``CommitConflict`` if another writer committed since ``base``."""
        sequence = base.sequence + 1 if base else 0
        if version is None:
            version = base.version + 1 if base else 0
        writer_id = unique_name()
        commit = Commit(
            sequence,
            version,
            operation,
            utc_now().isoformat(),
            writer_id,
            dict(parts),
            dict(info or {}),
        )
        # A rename never overwrites an existing folder, so exactly one concurrent writer reads back its own record.
        self._folder.write_text(
            f"log/_{writer_id}/commit.json", json.dumps(asdict(commit))
        )
        self._folder.rename(f"log/_{writer_id}", _log_entry_path(sequence))
        if self._commit(sequence).writer != writer_id:
            raise CommitConflict(f"{self.path} has moved on since this job read it")
        self.announce(commit)
        return commit

    def announce(self, commit: Commit) -> None:
        """Hook for subclasses to expose a published commit under the table's catalog names, if it has any."""

    def replace(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them read back from storage."""
        base = self.latest()
        part = self.stage(rows, partition_by, file_format)
        self.publish(base, "REPLACE", {ROWS: part})
        return self.load(part)

    def _commit(self, sequence: int) -> Commit:
        record = json.loads(self._folder.read_text(_commit_record_path(sequence)))
        return Commit(
            **{
                **record,
                "parts": {name: Part(**part) for name, part in record["parts"].items()},
            }
        )


def _log_entry_path(sequence: int) -> str:
    return f"log/{sequence:012d}"


def _commit_record_path(sequence: int) -> str:
    return f"{_log_entry_path(sequence)}/commit.json"
