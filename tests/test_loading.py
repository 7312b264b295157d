"""Tests for seeding the feature table, loading uploads, merging exports and reverting bad changes."""

import json
import re
from collections import Counter
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from newsledger.operators.audits import find_feed_gaps
from newsledger.operators.seed import (
    MAX_AGE_DAYS,
    SEED_NEWS_TEMPLATES,
    generate_seed_rows,
)
from newsledger.plans import corrections, loading
from newsledger.queries.loading import load_feature_files, setup_feature_table
from newsledger.schemas import (
    CATALOG_SCHEMA,
    EXPORTS_SCHEMA,
    FEATURE_COLUMNS,
    FEATURES_SCHEMA,
    UPLOADS_SCHEMA,
)
from newsledger.sources.inputs import read_tables, table_path, write_upload_files
from newsledger.sources.versioned import QUARANTINE
from newsledger.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    at,
    to_multiset,
    make_change_row,
    feature,
    make_dataframe,
    write_tables,
)

ENTRIES = [
    {
        "entry_id": 9,
        "car_manufacturer": "Ørn",
        "models": [None, ""],
        "features": ["Park {x}", None, "Park {x}"],
    },
    {
        "entry_id": -2,
        "car_manufacturer": "Acme",
        "models": ["One"],
        "features": ["Lane", ""],
    },
    {"entry_id": 3, "car_manufacturer": None, "models": ["One"], "features": ["Lost"]},
    {"entry_id": 4, "car_manufacturer": "Acme", "models": [None], "features": ["Lost"]},
    {"entry_id": 5, "car_manufacturer": "Acme", "models": None, "features": ["Lost"]},
    {"entry_id": 6, "car_manufacturer": "Acme", "models": ["One"], "features": None},
]


def payload(feature_id: object, **overrides) -> str:
    return json.dumps(
        feature(feature_id, **{"news_updated": "2025-03-09T02:30:00", **overrides})
    )


# Synthetic payloads covering malformed input and edge cases.
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        "{'core_feature_id': 1}",
        f"[{payload(1)}]",
    ),
    *(
        payload(2) + suffix
        for suffix in (" \n", "x", "}", "]", ",", ",{}", payload(3), " // note")
    ),
    *(
        payload(value)
        for value in (
            None,
            "4",
            4.0,
            1e3,
            True,
            [4],
            2**63,
            2**63 - 1,
            -(2**63),
            10**50,
            0,
        )
    ),
    *(
        payload(10 + n, car_name=value)
        for n, value in enumerate(["", " a\n", "\0😀", 5, False, {}, [], None])
    ),
    *(
        payload(20 + n, news_updated=f"2025-{timestamp}")
        for n, timestamp in enumerate(
            [
                "02-28T23:59:59.5",
                "02-28T23:59:59.123456",
                "02-28T23:59:59.1234567",
                "02-29T00:00:00",
                "03-01T24:00:00",
            ]
            + [
                "03-01T00:00:60",
                "03-01 00:00:00",
                "03-01T00:00:00Z",
                "03-01T00:00:00.",
                "03-01",
                "03-01T00:00:00\n",
            ]
        )
    ),
    *(
        payload(40 + n)[:-1] + f", {field}}}"
        for n, field in enumerate(
            [
                '"car_name": "last"',
                '"car_name": null',
                '"car_name": 1',
                '"CAR_NAME": 1',
                '"extra": {"a": 1, "a": 2}',
            ]
            + [
                '"extra": NaN',
                '"extra": 01',
                '"car_name": {"a": 1, "a": 2}',
                '"extra": "a\tb"',
                '"extra": 1e999',
            ]
        )
    ),
    '{"car_name": {"a": 1, "a": 2}, ' + payload(60)[1:],
    '{"core_feature_id": "x", ' + payload(61)[1:],
    payload(62).replace("car_model", "Car_model"),
    payload(63).replace("car_model", "car\\u005fmodel"),
    payload(64)[:-9],
    *(payload(70, car_name=name) for name in "abc"),
]


def decode(text: str | None) -> tuple | str:
    """Parse a payload with Python's JSON parser and return its values or the rejection reason."""
    try:
        fields = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    feature_id, *texts, timestamp = values = [
        fields.get(name) for name in FEATURE_COLUMNS
    ]
    if None in values:
        return "missing_field"
    if (
        type(feature_id) is not int
        or not -(2**63) <= feature_id < 2**63
        or {*map(type, values[1:])} != {str}
    ):
        return "bad_value"
    try:
        timestamp = re.fullmatch(
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?",
            timestamp,
            re.ASCII,
        )
        return feature_id, *texts, datetime.fromisoformat(timestamp[0])
    except (TypeError, ValueError):
        return "bad_value"


def reference_validate_uploads(uploads: list[dict]) -> Counter:
    verdicts, loaded_ids = {}, set()
    for upload in sorted(
        uploads, key=lambda upload: (upload["received_at"], upload["upload_id"])
    ):
        row = decode(upload["payload"])
        if isinstance(row, str) or row[0] in loaded_ids:
            verdict = (
                row if isinstance(row, str) else "duplicate_id",
                *[None] * len(FEATURE_COLUMNS),
            )
        else:
            verdict = ("loaded", *row)
            loaded_ids.add(row[0])
        verdicts.setdefault(upload["upload_id"], verdict)
    return Counter((upload_id, *verdict) for upload_id, verdict in verdicts.items())


def test_seed_rows_are_numbered_by_entry_and_position(spark, tmp_path):
    rows = setup_feature_table(spark, write_tables(tmp_path, maker_catalog=ENTRIES))
    expected = [
        (1, "Acme One", "Lane"),
        (2, "Acme One", ""),
        (3, "Ørn ", "Park {x}"),
        (4, "Ørn ", "Park {x}"),
    ]
    assert_rows(rows, "core_feature_id car_name core_feature", expected)
    assert all(
        name in news
        for name, news in to_multiset(rows, "core_feature", "core_feature_news")
    )


def test_seed_rows_are_uniformly_distributed_and_deterministic(spark, sliced):
    entry = {
        "car_manufacturer": "Acme",
        "models": ["A", None, "B", "C"],
        "features": ["Lane"] * 31,
    }
    catalog = make_dataframe(
        spark, CATALOG_SCHEMA, [entry | {"entry_id": 3 * n} for n in range(300)]
    )
    rows = generate_seed_rows(catalog, at(1)).toArrow()
    assert sorted(rows["core_feature_id"].to_pylist()) == list(range(1, 9_301))
    assert (
        to_multiset(rows)
        == to_multiset(generate_seed_rows(catalog.repartition(7), at(1)))
        != to_multiset(generate_seed_rows(catalog, at(1), seed=1))
    )

    timestamp_counts = Counter(rows["news_updated"].to_pylist())
    template_counts = Counter(rows["core_feature_news"].to_pylist())
    assert set(timestamp_counts) == {
        at(1) - timedelta(days=age) for age in range(MAX_AGE_DAYS + 1)
    }
    for counts, num_choices in [
        (timestamp_counts, 31),
        (template_counts, len(SEED_NEWS_TEMPLATES)),
        (to_multiset(rows, "car_model"), 3),
    ]:
        assert list(counts.values()) == pytest.approx(
            [rows.num_rows / num_choices] * num_choices, rel=0.2
        )


def test_small_catalog_with_large_arrays_is_exploded_across_partitions(spark):
    entry = {
        "car_manufacturer": "Acme",
        "models": ["One"],
        "features": list(map(str, range(35_000))),
    }
    rows = generate_seed_rows(
        make_dataframe(
            spark, CATALOG_SCHEMA, [entry | {"entry_id": n} for n in (1, 2)]
        ),
        at(1),
    )
    assert max(to_multiset(rows.selectExpr("spark_partition_id()")).values()) <= 20_000
    assert_rows(
        rows, "core_feature_id core_feature", enumerate(entry["features"] * 2, start=1)
    )


def test_reseeding_records_deletes_and_inserts_in_change_feed(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "fleet", "assists")
    assert (
        loading.seed_feature_table(
            warehouse, make_dataframe(spark, CATALOG_SCHEMA, ENTRIES), at(1)
        )
        == 4
    )
    assert (
        loading.seed_feature_table(
            warehouse, make_dataframe(spark, CATALOG_SCHEMA, ENTRIES[:1]), at(2)
        )
        == 2
    )
    assert (tmp_path / "fleet" / "assists").is_dir()
    changes = to_multiset(
        warehouse.features.changes(), "_commit_version", "_change_type"
    )
    assert changes == {(1, "insert"): 4, (2, "delete"): 4, (3, "insert"): 2}
    with pytest.raises(ValueError, match="not a name"):
        Warehouse(spark, str(tmp_path), "../fleet")


def test_edge_case_upload_validation_matches_python_reference(spark, tmp_path):
    uploads = [
        {"upload_id": n, "received_at": at(9, -(n // 2)), "payload": p}
        for n, p in enumerate(EDGE_CASE_PAYLOADS)
    ]
    verdicts = load_feature_files(
        spark, write_tables(tmp_path, feature_uploads=uploads + uploads[::3])
    )
    assert to_multiset(verdicts) == reference_validate_uploads(uploads)


def test_sample_upload_validation_matches_python_reference(spark, sample_data):
    uploads = pq.read_table(
        sample_data / "sf0.01" / "feature_uploads.parquet"
    ).to_pylist()
    assert to_multiset(
        load_feature_files(spark, str(sample_data / "sf0.01"))
    ) == reference_validate_uploads(uploads)


def test_load_deduplicates_by_upload_id_and_feature_id(spark, warehouse, tmp_path):
    def write_uploads(*uploads):
        rows = [
            {"upload_id": upload_id, "received_at": at(1), "payload": text}
            for upload_id, text in uploads
        ]
        write_upload_files(make_dataframe(spark, UPLOADS_SCHEMA, rows), landing_dir)

    table = warehouse.features
    landing_dir = str(tmp_path / "landing")
    write_uploads((1, payload(1)), (2, "{"))
    first = loading.load_uploads(table, landing_dir)
    assert loading.load_uploads(table, landing_dir) == first
    write_uploads((1, payload(1)), (3, payload(1)), (4, payload(2)))
    loading.load_uploads(table, landing_dir)
    assert_rows(table.changes(), "core_feature_id _commit_version", [(1, 1), (2, 2)])
    rejected = [(2, "{", "malformed"), (3, payload(1), "duplicate_id")]
    assert_rows(
        loading.read_quarantined_uploads(table), "upload_id payload verdict", rejected
    )


def test_merge_exports_is_idempotent(spark, warehouse, odd_dir):
    table, (features, exports) = warehouse.features, read_tables(
        spark, odd_dir, "car_features", "feature_exports"
    )
    table.import_rows(features)
    first, second = (loading.merge_exports(table, exports).info for _ in range(2))
    assert (
        first["inserted"]
        and first["updated"]
        and not (second["inserted"] or second["updated"])
    )
    assert to_multiset(table.read_part(QUARANTINE)) == to_multiset(
        exports.where("core_feature_id IS NULL")
    )


@pytest.fixture
def damaged(warehouse, tmp_path):
    feed = [
        make_change_row(n, "insert", 1, "Real", news_updated=at(-n)) for n in (1, 2, 3)
    ]
    feed += [
        make_change_row(1, "update_preimage", 2, "Real", news_updated=at(-1)),
        make_change_row(1, "update_postimage", 2, " "),
    ]
    feed += [
        make_change_row(2, "delete", 3, "Real", news_updated=at(-2)),
        make_change_row(4, "insert", 3, None),
    ]
    warehouse.features.adopt_feed(
        table_path(write_tables(tmp_path, feature_changes=feed), "feature_changes"), 3
    )
    return warehouse.features


def test_restore_commits_new_version(damaged):
    before = to_multiset(damaged.read())
    assert corrections.restore(damaged, 1).version == 4
    assert to_multiset(damaged.read()) == to_multiset(damaged.read(1))
    assert to_multiset(damaged.read(3)) == before
    assert find_feed_gaps(damaged.changes()).isEmpty()


def test_revert_void_news_only_updates_rows_with_prior_valid_news(damaged):
    corrections.revert_void_news(damaged)
    columns = "core_feature_id core_feature_news news_updated"
    assert_rows(
        damaged.read(),
        columns,
        [(1, "Real", at(-1)), (3, "Real", at(-3)), (4, None, at(0))],
    )
    assert_rows(damaged.changes(after=3), "core_feature_id", [(1,), (1,)])


def test_revert_void_news_restores_imported_news(spark, warehouse):
    table = warehouse.features
    table.import_rows(make_dataframe(spark, FEATURES_SCHEMA, [feature(1, "Real")]))
    loading.merge_exports(
        table,
        make_dataframe(
            spark,
            EXPORTS_SCHEMA,
            [feature(1, "", news_updated=at(2), exported_at=at(2))],
        ),
    )
    corrections.revert_void_news(table)
    assert_rows(table.read(), "core_feature_news news_updated", [("Real", at(0))])


@pytest.mark.parametrize("query", [setup_feature_table, load_feature_files])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
