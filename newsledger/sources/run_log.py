"""The refresh run log, which also prevents concurrent runs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from newsledger.functions.times import utc_now
from newsledger.schemas import RUNS_SCHEMA, TEXT, select_fields, schema
from newsledger.sources.inputs import records_to_df
from newsledger.sources.versioned import CommitConflict, VersionedTable

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
# The run timed out. It saved the news fetched so far and left the unrequested IDs for the next run.
CUT_SHORT = "cut_short"
_RUN_LOG_SCHEMA = schema(
    select_fields(RUNS_SCHEMA, "run_id", "started_at", "ended_at", "result_state"),
    error=TEXT,
)


class RunInProgress(RuntimeError):
    """Another run holds the table lock. If its process has died, resume that run."""


@dataclass
class RunRecord:
    """The state of one run. ``run_time`` is the timestamp it writes to ``news_updated``, in ISO format.

    ``table_version`` is the version of the feature table when the run first started.
    """

    run_id: int
    run_time: str
    started_at: str
    ended_at: str | None = None
    result_state: str = RUNNING
    error: str | None = None
    counts: dict[str, int | None] = field(default_factory=dict)
    table_version: int | None = None


def get_last_unfinished_run(runs_df: DataFrame) -> Row | None:
    """Return the run to resume: the most recently started run that did not succeed, if any."""
    unfinished_df = runs_df.where(~F.col("result_state").eqNullSafe(SUCCESS))
    return unfinished_df.orderBy(F.desc("started_at"), F.desc("run_id")).first()


class RunLog(VersionedTable):
    """A log of run states. Each start is a commit, so only one concurrent start succeeds and no lock file is needed."""

    def records(self) -> Iterator[RunRecord]:
        """Iterate over every recorded state of every run, newest first."""
        return (RunRecord(**commit.info) for commit in self.commits())

    def read(self) -> DataFrame:
        """Return the latest state of each run, in the schema that the run reports expect."""
        latest_by_run_id = {
            record.run_id: record for record in reversed(list(self.records()))
        }
        rows = [
            {
                "run_id": record.run_id,
                "started_at": datetime.fromisoformat(record.started_at),
                "ended_at": record.ended_at and datetime.fromisoformat(record.ended_at),
                "result_state": record.result_state,
                "error": record.error,
            }
            for record in latest_by_run_id.values()
        ]
        return records_to_df(self.spark, _RUN_LOG_SCHEMA, rows)

    def find(self, run_id: int) -> RunRecord | None:
        """Return the latest record for ``run_id``, or None if there is none."""
        return next(
            (record for record in self.records() if record.run_id == run_id), None
        )

    @contextmanager
    def running(
        self,
        run_id: int,
        run_time: datetime,
        resume: bool = False,
        table_version: int | None = None,
    ) -> Iterator[RunRecord]:
        """Lock the table for the duration of a run and record its result.

        ``resume`` continues the same run after its process died without recording a result.
        """
        base = self.latest()
        if (
            base
            and base.info["result_state"] == RUNNING
            and not (resume and base.info["run_id"] == run_id)
        ):
            raise RunInProgress(
                f"run {base.info['run_id']} has been running since {base.info['started_at']}"
            )
        record = RunRecord(
            run_id,
            run_time.isoformat(),
            utc_now().isoformat(),
            table_version=table_version,
        )
        try:
            start_commit = self.publish(base, "START", {}, asdict(record))
        except CommitConflict as conflict:
            raise RunInProgress("another run started at the same moment") from conflict
        try:
            yield record
            record.result_state = CUT_SHORT if record.counts.get("unasked") else SUCCESS
        except BaseException as error:
            record.result_state, record.error = (
                FAILED,
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            record.ended_at = utc_now().isoformat()
            self.publish(start_commit, "END", {}, asdict(record))
