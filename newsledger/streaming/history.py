"""SCD Type 2 history maintained from a streaming change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.operators.feed import EVENT_TYPES, is_change_type
from newsledger.operators.history import generate_surrogate_key, validity_columns
from newsledger.operators.ordered import Lead, OrderedGroups
from newsledger.operators.skew import Sample
from newsledger.schemas import (
    BIGINT,
    CHANGE_TYPE,
    CHANGES_SCHEMA,
    COMMIT_TIMESTAMP,
    DELETE,
    END,
    FEATURE_COLUMNS,
    ID,
    START_VERSION,
    SURROGATE_KEY,
    TIME,
    VALUE_COLUMNS,
    COMMIT_VERSION,
    schema,
)
from newsledger.sources.versioned import Commit
from newsledger.streaming.sink import MicroBatch, StreamSink


class StreamedHistory(StreamSink):
    """Stores one row per ID and version, including deletes, so a late event can correct the preceding row's validity.

    Surrogate keys are stable once assigned. The merge is idempotent for duplicate events, so the streaming
    query is stateless.
    """

    logs = {"feature_changes": CHANGES_SCHEMA}
    columns = schema(
        CHANGES_SCHEMA,
        end_version=BIGINT,
        effective_end_date=TIME,
        surrogate_key=BIGINT,
    )
    key = ID

    def follow(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.where(is_change_type(*EVENT_TYPES))

    def reach(self) -> tuple[Column, Column]:
        """Return the lower bound and filter that skip rows closed before their ID's earliest incoming version."""
        return F.min(COMMIT_VERSION), F.expr(
            "end_version IS NULL OR end_version >= reach"
        )

    def totals(self, base: Commit) -> dict[str, Column]:
        return {
            "last_key": F.greatest(
                F.max(SURROGATE_KEY), F.lit(_get_last_surrogate_key(base))
            )
        }

    def combine(self, target_df: DataFrame, batch: MicroBatch) -> DataFrame:
        combined_df = batch.rows.unionByName(
            target_df.select(*CHANGES_SCHEMA.names, SURROGATE_KEY),
            allowMissingColumns=True,
        )
        by_version = OrderedGroups(Sample.of(combined_df), [COMMIT_VERSION], key=ID)
        event = F.max_by(
            F.struct(*VALUE_COLUMNS, CHANGE_TYPE, COMMIT_TIMESTAMP), CHANGE_TYPE
        )
        events_df = by_version.ties(combined_df).agg(
            event.alias("event"), F.max(SURROGATE_KEY).alias(SURROGATE_KEY)
        )
        with_next_df = by_version.scan(
            events_df.select("*", "event.*"),
            next=Lead(F.struct(COMMIT_VERSION, COMMIT_TIMESTAMP)),
        )
        return with_next_df.select(
            *CHANGES_SCHEMA.names,
            F.col("next")[COMMIT_VERSION].alias("end_version"),
            F.col("next")[COMMIT_TIMESTAMP].alias(END),
            F.coalesce(
                SURROGATE_KEY,
                F.when(
                    ~is_change_type(DELETE),
                    generate_surrogate_key(_get_last_surrogate_key(batch.base)),
                ),
            ).alias(SURROGATE_KEY),
        )

    def read(self) -> DataFrame:
        upserts_df = (
            super()
            .read()
            .where(~is_change_type(DELETE))
            .withColumnRenamed(COMMIT_VERSION, START_VERSION)
        )
        return upserts_df.select(
            *FEATURE_COLUMNS,
            *validity_columns(F.col(COMMIT_TIMESTAMP), F.col(END)),
            SURROGATE_KEY,
            START_VERSION,
        )


def _get_last_surrogate_key(commit: Commit) -> int:
    return commit.info.get("last_key", 0)
