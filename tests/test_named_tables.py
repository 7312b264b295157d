"""Tests for reading warehouse tables by name through the Spark SQL catalog."""

from newsledger.plans import refresh
from newsledger.plans.history import follow
from newsledger.schemas import FEATURES_SCHEMA, HISTORY_COLUMNS
from newsledger.sources.inputs import table_path
from newsledger.sources.warehouse import Warehouse
from tests.services import RecordingService
from tests.support import assert_rows, at, to_multiset, feature, make_dataframe


def test_commits_are_visible_in_catalog_tables_across_sessions(
    spark, tmp_path, odd_dir
):
    warehouse = Warehouse(
        spark, str(tmp_path / "a folder"), "order", history_name="past"
    )
    reader_session = spark.newSession()
    warehouse.features.import_rows(
        make_dataframe(spark, FEATURES_SCHEMA, [feature(1), feature(2)])
    )
    warehouse.history.adopt(table_path(odd_dir, "feature_history"), source_version=0)
    assert ("order",) in to_multiset(reader_session.sql("SHOW SCHEMAS"))
    assert_rows(
        reader_session.table("order.features"), "core_feature_news", [("Old news",)] * 2
    )

    refresh.run_nightly(warehouse, RecordingService(tmp_path / "calls"), at(5))
    assert_rows(
        reader_session.table("order.features"),
        "core_feature_news",
        [("News on 1",), ("News on 2",)],
    )
    assert to_multiset(reader_session.table("order.features_changes")) == to_multiset(
        warehouse.features.changes()
    )
    assert to_multiset(reader_session.table("order.past")) == to_multiset(
        warehouse.history.read(), *HISTORY_COLUMNS
    )


def test_empty_tables_can_be_registered_later(spark, tmp_path):
    unregistered = Warehouse(spark, str(tmp_path), "later", in_catalog=False)
    unregistered.features.create()
    follow(unregistered.history, unregistered.features)
    assert not spark.catalog.databaseExists("later")

    Warehouse(spark, str(tmp_path), "later").register()
    assert spark.table("later.features").schema == FEATURES_SCHEMA
    assert all(spark.table(name).isEmpty() for name in unregistered.catalog_names)
