"""Streaming sinks that merge micro-batches into versioned tables.

All streaming state is held in Spark's state store. There is no watermark, so late rows are never dropped. Each
table holds one merged row per key and is partitioned into buckets; a batch rewrites the buckets it affects.
The batch ID is committed together with the data, which makes replaying a batch idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsledger.sources.buckets import BUCKET, Buckets
from newsledger.sources.files import Folder, written
from newsledger.sources.versioned import ROWS, Commit, Part, VersionedTable

# Batch keys are hashed into at most this many cells, which bounds the broadcast size regardless of batch size.
_CELLS = 1 << 19


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, its row count and the base commit it is merged into."""

    rows: DataFrame
    count: int
    base: Commit


class StreamSink(VersionedTable, ABC):
    #: The source logs, each mapped to its read schema.
    logs: ClassVar[Mapping[str, StructType]]
    #: The schema of the target table.
    columns: ClassVar[StructType]
    #: The bucketing column. A batch only modifies rows whose key appears in that batch.
    key: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def follow(self, *logs: DataFrame) -> DataFrame:
        """Build the streaming query over the source logs. Its output is merged into the table."""

    @abstractmethod
    def combine(self, existing_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Return the rows that replace ``existing_df``, which includes every stored row the batch affects."""

    def reach(self) -> tuple[Column, Column]:
        """Return a batch aggregate and a predicate that uses it, as ``reach``, to select stored rows that may change."""
        return F.count("*"), F.lit(True)

    def totals(self, base_commit: Commit) -> dict[str, Column]:
        """Return aggregates over the written rows to record in the commit metadata."""
        return {}

    def side_parts(self, existing_df: DataFrame, batch: MicroBatch) -> dict[str, Part]:
        """Return additional parts to commit alongside the rows."""
        return {}

    def create(self, rows: DataFrame | None = None) -> Commit:
        """Create the table if it does not exist, optionally with initial ``rows``."""
        if commit := self.latest():
            return commit
        buckets = Buckets.of(self.spark)
        part, write_metrics = (
            (Part.of(self.columns), {})
            if rows is None
            else self._stage_in_buckets(rows, buckets)
        )
        metadata = {
            "buckets": buckets.count,
            "rows": write_metrics.get("rows_written", 0),
            "batch_id": -1,
        }
        return self.publish(None, "CREATE", {ROWS: part}, metadata)

    def merge(self, rows: DataFrame, batch_id: int) -> Commit:
        """Merge one micro-batch and commit the result."""
        base_commit = self.create()
        buckets = Buckets.of(self.spark, base_commit)
        row_count = base_commit.info.get("rows", 0)
        with Folder.temporary(self.spark, "batch") as temp_dir:
            # Fully consume the batch even if it is a replay: Spark only commits its state after that.
            affected_buckets = F.collect_set(buckets.of_key(self.key))
            rows, batch_metrics = written(
                rows,
                f"{temp_dir.path}/rows",
                count=F.count("*"),
                touched=affected_buckets,
            )
            if not batch_metrics["count"] or batch_id <= base_commit.info["batch_id"]:
                return base_commit
            batch = MicroBatch(rows, batch_metrics["count"], base_commit)
            target_buckets = buckets.grown_for(self.spark, row_count)
            buckets_to_rewrite = (
                batch_metrics["touched"]
                if target_buckets == buckets
                else range(buckets.count)
            )
            replaced_part, unchanged_part = buckets.split(
                base_commit.parts[ROWS], buckets_to_rewrite
            )
            affected_df, unaffected_df = self.divide(self.load(replaced_part), rows)
            merged_df = (
                self.combine(affected_df, batch)
                .select(*self.columns.names)
                .unionByName(unaffected_df)
            )
            new_part, write_metrics = self._stage_in_buckets(
                merged_df, target_buckets, **self.totals(base_commit)
            )
            parts = {
                ROWS: unchanged_part + new_part,
                **self.side_parts(affected_df, batch),
            }
        unchanged_count = (
            row_count - self.load(replaced_part).count()
            if unchanged_part.folders
            else 0
        )
        metadata = {
            "batch_id": batch_id,
            "buckets": target_buckets.count,
            "rows": unchanged_count + write_metrics["rows_written"],
        }
        return self.publish(
            base_commit,
            "MERGE",
            parts,
            {**base_commit.info, **write_metrics, **metadata},
        )

    def divide(
        self, existing_df: DataFrame, rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split stored rows, without shuffling them, into those the batch may change and those to copy unchanged."""
        key_hash, (reach_agg, can_change) = (
            F.pmod(F.xxhash64(self.key), F.lit(_CELLS)),
            self.reach(),
        )
        summary_df = rows.groupBy(key_hash.alias("cell")).agg(reach_agg.alias("reach"))
        joined_df = existing_df.withColumn("cell", key_hash).join(
            F.broadcast(summary_df), "cell", "left"
        )
        is_affected = F.col("reach").isNotNull() & can_change
        return joined_df.where(is_affected).select(
            *existing_df.columns
        ), joined_df.where(~is_affected).select(*existing_df.columns)

    def _stage_in_buckets(
        self, rows: DataFrame, buckets: Buckets, **aggregates: Column
    ) -> tuple[Part, dict]:
        bucketed_df = rows.to(self.columns).withColumn(BUCKET, buckets.of_key(self.key))
        staged, metrics = self.stage_measured(
            bucketed_df, BUCKET, rows_written=F.count("*"), **aggregates
        )
        return Part.of(self.columns) + self.subfolders(staged), metrics


class AggregateSink(StreamSink, ABC):
    """A sink that upserts a streaming aggregation by ``key``. Spark emits each updated row in full."""

    output_mode = "update"

    def combine(self, existing_df: DataFrame, batch: MicroBatch) -> DataFrame:
        return existing_df.join(batch.rows, self.key, "left_anti").unionByName(
            batch.rows
        )
