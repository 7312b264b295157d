"""Queries that load data into the feature table and roll back bad writes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsledger.operators.commits import latest_version
from newsledger.operators.feed import NEW_VALUE_TYPES, last_version, is_change_type
from newsledger.plans import corrections, loading
from newsledger.schemas import CHANGE_TYPE, FEATURE_COLUMNS, ID, INSERT, POSTIMAGE
from newsledger.sources.inputs import (
    read_table,
    read_tables,
    table_path,
    write_upload_files,
)
from newsledger.sources.warehouse import Warehouse

SETUP_TIME = datetime(2025, 3, 1)
RESTORE_TIME = datetime(2025, 3, 8)


def setup_feature_table(
    spark: SparkSession,
    data_dir: str,
    namespace: str = "trial",
    name: str = "features",
    as_of: datetime = SETUP_TIME,
    seed: int = 0,
) -> DataFrame:
    """Create a feature table and seed it with numbered rows from the manufacturer catalog in one commit."""
    warehouse = Warehouse.scratch(spark, namespace=namespace, name=name)
    loading.seed_feature_table(
        warehouse, read_table(spark, data_dir, "maker_catalog"), as_of, seed
    )
    return warehouse.features.read()


def load_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the uploads as JSON Lines, load them into an empty table and return each upload's load status."""
    warehouse = Warehouse.scratch(spark)
    landing_path = warehouse.path("landing")
    write_upload_files(read_table(spark, data_dir, "feature_uploads"), landing_path)
    loading.load_uploads(warehouse.features, landing_path)
    return loading.read_upload_verdicts(warehouse.features)


def upsert_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports into the feature table and return all rows labeled 'inserted', 'updated' or 'kept'."""
    features, exports = read_tables(spark, data_dir, "car_features", "feature_exports")
    table = Warehouse.scratch(spark).features
    import_commit = table.import_rows(features)
    loading.merge_exports(table, exports)
    upserted = (
        table.changes(after=import_commit.version)
        .where(is_change_type(*NEW_VALUE_TYPES))
        .select(ID, CHANGE_TYPE)
    )
    action = (
        F.when(is_change_type(INSERT), "inserted")
        .when(is_change_type(POSTIMAGE), "updated")
        .otherwise("kept")
    )
    return (
        table.read()
        .join(upserted, ID, "left")
        .select(*FEATURE_COLUMNS, action.alias("merge_action"))
    )


def restore_table_version(
    spark: SparkSession, data_dir: str, before: datetime = RESTORE_TIME
) -> DataFrame:
    """Restore the last version earlier than ``before`` in one new commit and return that commit's changes."""
    feed, commits = read_tables(spark, data_dir, "feature_changes", "table_commits")
    head_version = max(
        (v for v in (last_version(feed), latest_version(commits)) if v is not None),
        default=0,
    )
    table = Warehouse.scratch(spark).features
    table.adopt_feed(table_path(data_dir, "feature_changes"), head_version)
    corrections.restore(table, latest_version(commits, before))
    return table.changes(after=head_version).select(*FEATURE_COLUMNS, CHANGE_TYPE)


def revert_placeholder_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revert blank or placeholder news in one commit and return the affected features with any restored news."""
    head_version = last_version(read_table(spark, data_dir, "feature_changes"))
    table = Warehouse.scratch(spark).features
    table.adopt_feed(table_path(data_dir, "feature_changes"), head_version or 0)
    corrections.revert_void_news(table)
    return table.read_part(corrections.FINDINGS)
