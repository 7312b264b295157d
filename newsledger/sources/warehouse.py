"""The tables of one deployment, grouped in a namespace."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.schemas import ANSWERS_SCHEMA, ID
from newsledger.sources.answer_log import AnswerLog
from newsledger.sources.catalog import create_schema
from newsledger.sources.feature_table import FeatureTable
from newsledger.sources.files import Folder, new_scratch_path
from newsledger.sources.history_table import HistoryTable
from newsledger.sources.run_log import RunLog
from newsledger.sources.versioned import Part, VersionedTable


@dataclass(frozen=True)
class Warehouse:
    """Access to the feature table at ``<root>/<namespace>/<name>`` and its auxiliary tables at ``..._<suffix>``.

    If ``in_catalog`` is set, every commit is also exposed in the Spark catalog: the table as ``<namespace>.<name>``,
    and its change feed and history in the same namespace, by default as ``<name>_changes`` and ``<name>_history``.
    """

    spark: SparkSession
    root: str
    namespace: str = "cars"
    name: str = "features"
    feed_name: str | None = None
    history_name: str | None = None
    in_catalog: bool = True

    def __post_init__(self):
        for identifier in (
            self.namespace,
            self.name,
            *filter(None, (self.feed_name, self.history_name)),
        ):
            if not re.fullmatch(r"[A-Za-z]\w*", identifier, re.ASCII):
                raise ValueError(
                    f"{identifier!r} is not a name of letters, digits and underscores"
                )

    @classmethod
    def scratch(cls, spark: SparkSession, **names: str) -> "Warehouse":
        """Return an empty warehouse in the cluster's shared folder. It uses the catalog only if ``names`` are given."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), in_catalog=bool(names), **names
        )

    @property
    def catalog_names(self) -> tuple[str, str, str]:
        """The qualified names of the feature table, its change feed and its history."""
        names = (
            self.name,
            self.feed_name or f"{self.name}_changes",
            self.history_name or f"{self.name}_history",
        )
        return tuple(f"{self.namespace}.{name}" for name in names)

    def create_namespace(self) -> None:
        """Create the namespace's folder and catalog schema if they do not exist."""
        Folder(self.spark, self.root).make(self.namespace)
        if self.in_catalog:
            create_schema(self.spark, self.namespace)

    def register(self) -> None:
        """Register the latest table versions in a catalog that lacks them, such as that of a new session."""
        for table in (self.features, self.history):
            if commit := table.latest():
                table.announce(commit)

    def path(self, suffix: str | None = None) -> str:
        """Return the path of the feature table, or of the auxiliary table with the given ``suffix``."""
        return f"{self.root.rstrip('/')}/{self.namespace}/{self.name}" + (
            f"_{suffix}" if suffix else ""
        )

    def table(self, suffix: str) -> VersionedTable:
        """Return an auxiliary table that its job fully overwrites, such as the work list."""
        return VersionedTable(self.spark, self.path(suffix))

    @property
    def features(self) -> FeatureTable:
        """The feature table with its change feed."""
        return FeatureTable(
            self.spark, self.path(), self.catalog_names[:2] if self.in_catalog else None
        )

    @property
    def history(self) -> HistoryTable:
        """The SCD Type 2 history of the feature table."""
        return HistoryTable(
            self.spark,
            self.path("history"),
            self.catalog_names[2] if self.in_catalog else None,
        )

    @property
    def runs(self) -> RunLog:
        """The log of all refresh runs."""
        return RunLog(self.spark, self.path("runs"))

    def answers(self, run_id: int | str) -> AnswerLog:
        """Return the answer log for a run."""
        return AnswerLog(self.spark, f"{self.path('answers')}/{run_id}")

    def statuses(self, run_id: int | str) -> VersionedTable:
        """Return the table of completion records for a run."""
        return VersionedTable(self.spark, f"{self.path('statuses')}/{run_id}")

    def choice(self, run_id: int) -> VersionedTable:
        """Return the table of parameters for a run over selected features, each with its ``lookup_status``."""
        return VersionedTable(self.spark, f"{self.path('choices')}/{run_id}")

    def calls(self) -> DataFrame:
        """Return the service calls of all runs, in the schema that the call reports expect.

        The service assigns no ID to failed calls, so every ``response_id`` is a hash of the run, feature and attempt.
        """
        run_ids = {record.run_id for record in self.runs.records()}
        answers_part = sum(
            (self.answers(run_id).stored() for run_id in sorted(run_ids)),
            Part.of(ANSWERS_SCHEMA),
        )
        return self.runs.load(answers_part).withColumn(
            "response_id", F.xxhash64("run_id", ID, "attempt")
        )

    def create_views(self) -> None:
        """Create temporary views of the latest versions: ``<name>`` for the table, ``<name>_<suffix>`` for the rest."""
        views = {
            "": self.features.read(),
            "_changes": self.features.changes(),
            "_commits": self.features.commit_log(),
            "_runs": self.runs.read(),
            "_calls": self.calls(),
        }
        if self.history.latest():
            views["_history"] = self.history.read()
        for suffix, df in views.items():
            df.createOrReplaceTempView(self.name + suffix)
