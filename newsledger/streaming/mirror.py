"""A downstream replica of the feature table, maintained from its change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.operators.feed import get_latest_events, is_change_type
from newsledger.schemas import (
    BIGINT,
    CHANGES_SCHEMA,
    DELETE,
    FEATURES_SCHEMA,
    FLAG,
    ID,
    VALUE_COLUMNS,
    COMMIT_VERSION,
    schema,
)
from newsledger.streaming.sink import AggregateSink


class TableMirror(AggregateSink):
    """Keeps the highest-version event per ID. Deletes leave a tombstone so that late changes cannot restore the row."""

    logs = {"feature_changes": CHANGES_SCHEMA}
    columns = schema(FEATURES_SCHEMA, last_version=BIGINT, is_deleted=FLAG)
    key = ID

    def follow(self, changes_df: DataFrame) -> DataFrame:
        is_deleted = is_change_type(DELETE)
        value_columns = (
            F.when(~is_deleted, F.col(name)).alias(name) for name in VALUE_COLUMNS
        )
        metadata_columns = F.col(COMMIT_VERSION).alias(
            "last_version"
        ), is_deleted.alias("is_deleted")
        return get_latest_events(changes_df).select(
            ID, *value_columns, *metadata_columns
        )
