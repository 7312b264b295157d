"""Daily alerts from a streaming change feed: one per feature for each day its news changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from newsledger.operators.feed import is_change_type, pair_update_images
from newsledger.schemas import (
    BIGINT,
    CHANGE_KEY,
    CHANGES_SCHEMA,
    COMMIT_TIMESTAMP,
    ID,
    NEWS,
    POSTIMAGE,
    PREIMAGE,
    TEXT,
    COMMIT_VERSION,
    select_fields,
    schema,
)
from newsledger.streaming.sink import MicroBatch, StreamSink

_ALERTS_SCHEMA = schema(
    core_feature_id=BIGINT,
    alert_day=DateType(),
    news_changes=BIGINT,
    old_news=TEXT,
    new_news=TEXT,
)


class UpdateDigest(StreamSink):
    """Buffers update images in streaming state until both arrive, deduplicating them so each pair is emitted once."""

    logs = {
        "feature_changes": select_fields(
            CHANGES_SCHEMA, *CHANGE_KEY, COMMIT_TIMESTAMP, NEWS
        )
    }
    columns = schema(_ALERTS_SCHEMA, first_version=BIGINT, last_version=BIGINT)
    key = ID
    output_mode = "update"

    def follow(self, changes_df: DataFrame) -> DataFrame:
        images_df = changes_df.where(
            is_change_type(PREIMAGE, POSTIMAGE)
        ).dropDuplicates(list(CHANGE_KEY))
        pairs_df = pair_update_images(
            images_df, F.struct(NEWS), F.struct(NEWS, COMMIT_TIMESTAMP)
        )
        before, after = F.col("before"), F.col("after")
        return pairs_df.where(
            before.isNotNull()
            & after.isNotNull()
            & ~before[NEWS].eqNullSafe(after[NEWS])
        ).select(
            ID,
            after[COMMIT_TIMESTAMP].cast("date").alias("alert_day"),
            F.lit(1).alias("news_changes"),
            before[NEWS].alias("old_news"),
            after[NEWS].alias("new_news"),
            F.col(COMMIT_VERSION).alias("first_version"),
            F.col(COMMIT_VERSION).alias("last_version"),
        )

    def combine(self, target_df: DataFrame, batch: MicroBatch) -> DataFrame:
        return (
            target_df.unionByName(batch.rows)
            .groupBy(ID, "alert_day")
            .agg(
                F.sum("news_changes").alias("news_changes"),
                F.min_by("old_news", "first_version").alias("old_news"),
                F.max_by("new_news", "last_version").alias("new_news"),
                F.min("first_version").alias("first_version"),
                F.max("last_version").alias("last_version"),
            )
        )

    def read(self) -> DataFrame:
        return super().read().select(*_ALERTS_SCHEMA.names)
