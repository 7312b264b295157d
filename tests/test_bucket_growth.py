"""Tests that tables are rebucketed as they grow, which limits write amplification for small changes."""

import pytest

from newsledger.plans.history import extend
from newsledger.schemas import (
    CHANGE_TYPE,
    CHANGES_SCHEMA,
    COMMIT_TIMESTAMP,
    INSERT,
    POSTIMAGE,
    COMMIT_VERSION,
)
from newsledger.sources.buckets import BUCKET_ROWS_CONF_KEY
from newsledger.sources.history_table import OPEN, HistoryTable
from newsledger.sources.versioned import ROWS
from newsledger.streaming.history import StreamedHistory
from tests.support import assert_rows, at, feature, make_dataframe

BATCHES = {1: (INSERT, range(100)), 2: (POSTIMAGE, [7]), 3: (POSTIMAGE, [8])}
EXPECTED_HISTORY = [
    *((key, 1, key not in (7, 8)) for key in range(100)),
    (7, 2, True),
    (8, 3, True),
]


@pytest.fixture
def batches(spark, configure):
    configure(BUCKET_ROWS_CONF_KEY, 10)
    commit_metadata = {
        version: {COMMIT_VERSION: version, COMMIT_TIMESTAMP: at(version)}
        for version in BATCHES
    }
    return [
        make_dataframe(
            spark,
            CHANGES_SCHEMA,
            [
                feature(key) | commit_metadata[version] | {CHANGE_TYPE: change_type}
                for key in keys
            ],
        )
        for version, (change_type, keys) in BATCHES.items()
    ]


def assert_rebucketed_once(table, commits, part):
    assert [commit.info["buckets"] for commit in commits] == [4, 16, 16]
    replaced_dirs = set(commits[1].parts[part].folders) - set(
        commits[2].parts[part].folders
    )
    assert len({path.rpartition("/")[2] for path in replaced_dirs}) == 1
    assert_rows(
        table.read(), "core_feature_id start_version is_current", EXPECTED_HISTORY
    )


def test_history_table_is_rebucketed_on_growth(spark, tmp_path, batches):
    history = HistoryTable(spark, str(tmp_path))
    assert_rebucketed_once(
        history, [extend(history, batch_df) for batch_df in batches], OPEN
    )


def test_streaming_table_is_rebucketed_on_growth(spark, tmp_path, batches):
    sink = StreamedHistory(spark, str(tmp_path))
    commits = [
        sink.merge(batch_df, batch_id) for batch_id, batch_df in enumerate(batches)
    ]
    assert [commit.info["rows"] for commit in commits] == [100, 101, 102]
    assert_rebucketed_once(sink, commits, ROWS)
