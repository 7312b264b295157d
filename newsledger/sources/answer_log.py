"""Persistent answer log for a single run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.functions.answers import call_failed
from newsledger.schemas import ANSWERS_SCHEMA
from newsledger.sources.versioned import ROWS, Commit, Part, VersionedTable

IMPORTED_ATTEMPT = 0


class AnswerLog(VersionedTable):
    """Stores raw answers before processing, so downstream steps never call the service again."""

    def read(self) -> DataFrame:
        """Return all stored answers, or an empty DataFrame if there are none."""
        return self.load(self.stored())

    def stored(self) -> Part:
        """Return the ``Part`` listing the folders of all committed answers."""
        commit = self.latest()
        return commit.parts[ROWS] if commit else Part.of(ANSWERS_SCHEMA)

    def totals(self) -> dict[str, int]:
        """Return the latest attempt number and the cumulative call and failure counts."""
        commit = self.latest()
        return (
            commit.info
            if commit
            else {"attempt": IMPORTED_ATTEMPT, "calls": 0, "failed_calls": 0}
        )

    def append(self, answers_df: DataFrame, attempt: int) -> int:
        """Append an attempt's answers, or one batch of them, and return the number of failed calls."""
        base_commit, totals = self.latest(), self.totals()
        part, counts = self.stage_measured(
            answers_df, calls=F.count("*"), failed_calls=F.count_if(call_failed())
        )
        info = {
            "attempt": attempt,
            **{name: totals[name] + count for name, count in counts.items()},
        }
        self.publish(
            base_commit,
            "APPEND",
            {ROWS: base_commit.parts[ROWS] + part if base_commit else part},
            info,
        )
        return counts["failed_calls"]

    def import_responses(self, responses_df: DataFrame) -> Commit:
        """Initialize the log from responses that another client recorded for the run."""
        status = F.when(call_failed(), "error").otherwise("ok")
        answers_df = responses_df.withColumns(
            {"call_status": status, "attempt": F.lit(IMPORTED_ATTEMPT).cast("bigint")}
        )
        return self.publish(
            None,
            "IMPORT",
            {ROWS: self.stage(answers_df.select(*ANSWERS_SCHEMA.names))},
            self.totals(),
        )
