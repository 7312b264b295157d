"""Tests for audits and reports using small synthetic datasets and hand-computed expected results."""

import pytest

from newsledger.operators import answer_audits, commits, run_reports, updates
from newsledger.operators.skew import MIN_SLICE_ROWS_CONF_KEY
from newsledger.schemas import (
    CHANGES_SCHEMA,
    COMMITS_SCHEMA,
    FEATURES_SCHEMA,
    RESPONSES_SCHEMA,
)
from tests.support import (
    assert_rows,
    at,
    make_change_row,
    feature,
    make_dataframe,
    response,
)


def answer(response_id: int, feature_id: int, *texts: str, **overrides) -> dict:
    return response(
        response_id, feature_id, blocks=[{"text": text} for text in texts], **overrides
    )


def make_content_with_citations(text: str, *urls: str | None) -> list[dict]:
    return [{"text": text}, *({"url": url} for url in urls)]


def commit(version: int, day: float, operation: str = "UPDATE") -> dict:
    return {"commit_version": version, "committed_at": at(day), "operation": operation}


def test_finds_misclassified_answers(spark):
    rows = [
        answer(n, n, "Let me look that up.", f"Recall number {n}") for n in range(5)
    ]
    rows += [
        answer(10 + n, n, "A fix is out.", *["Ask for sources."] * (n < 5))
        for n in range(11)
    ]
    rows += [
        answer(30, 1, "Let me look that up.", "No new updates found."),
        answer(31, 1, "NO NEW  updates found"),
        answer(32, 1, " \n"),
        answer(33, 1, 'The notice "Error: 7" is gone.'),
        answer(34, 1, "Error: busy"),
        answer(35, 1, "Real news.", "Ask for sources."),
        answer(36, 1, "Let me look that up.", "Lost", error_message=""),
    ]
    expected = [
        *((n, "preamble_before_news") for n in range(5)),
        (30, "preamble"),
        (31, "marker_variant"),
    ]
    result_df = answer_audits.find_misclassified_answers(
        make_dataframe(spark, RESPONSES_SCHEMA, rows * 2)
    )
    assert_rows(
        result_df,
        "response_id finding",
        [*expected, (32, "void_text"), (33, "quoted_error")],
    )


def test_summarizes_retry_success_by_error_kind(spark):
    errors = [
        "503 busy",
        "503 down\n at gate",
        "Timeout after 30 s",
        "timeout after 9 s\nat",
        "connection reset",
        "",
    ]
    rows = [response(n, n, error_message=error) for n, error in enumerate(errors)]
    rows += [
        response(10, 0),
        response(11, 1, error_message="timeout"),
        response(12, 2),
        response(13, 9),
        rows[4],
    ]
    assert_rows(
        run_reports.summarize_retry_success(
            make_dataframe(spark, RESPONSES_SCHEMA, rows)
        ),
        "error_kind failed_items retried_items recovery_rate",
        [
            ("503", 2, 2, 0.5),
            ("timeout after # s", 2, 1, 1.0),
            ("connection reset", 1, 0, None),
            ("no message", 1, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "slice_rows, copies",
    [(20_000, 2), (10, 2), (10, 200)],
    ids=["plain", "salted", "crowded"],
)
def test_search_usage_handles_null_and_duplicate_ids(
    spark, configure, slice_rows, copies
):
    configure(MIN_SLICE_ROWS_CONF_KEY, slice_rows)
    usage = {"searches": 2, "input_tokens": 10, "output_tokens": 1024}
    rows = [response(n, 1, call_usage=usage) for n in [*range(30), *[0] * copies]]
    rows += [response(n, None, None) for n in range(30, 50)]
    rows += [
        # Rows with the same response ID but different metrics count as separate calls.
        response(50, 2, call_usage={"searches": 6}),
        response(50, 2, call_usage={"output_tokens": 1025}),
        response(50, 2, error_message=""),
        response(51, 3, call_usage=usage),
        response(52, 99, blocks=None),
        response(53, 1, "", run_id=None) | {"response_id": None},
    ]
    makers = [
        (1, "Acme"),
        (2, "Bolt"),
        (2, ""),
        (3, None),
        (4, "Unasked"),
        (None, "Nameless"),
    ]
    features = [
        feature(feature_id, car_manufacturer=maker) for feature_id, maker in makers
    ]
    assert_rows(
        run_reports.summarize_search_usage(
            make_dataframe(spark, RESPONSES_SCHEMA, rows * 2),
            make_dataframe(spark, FEATURES_SCHEMA, features * 2),
        ),
        "run_id maker calls searches input_tokens output_tokens over_limit_calls accepted_calls searches_per_update",
        [
            (1, "Acme", 30, 60, 300, 30_720, 0, 30, 2.0),
            (1, "Bolt", 3, 6, 0, 1025, 2, 2, 3.0),
            (1, "", 3, 6, 0, 1025, 2, 2, 3.0),
            (1, "unknown", 22, 2, 10, 1024, 0, 1, 2.0),
            (None, "Acme", 1, 0, 0, 0, 0, 0, None),
        ],
    )


def test_search_usage_without_calls_or_features(spark):
    no_calls_df = run_reports.summarize_search_usage(
        make_dataframe(spark, RESPONSES_SCHEMA, []),
        make_dataframe(spark, FEATURES_SCHEMA, [feature(1)]),
    )
    assert_rows(no_calls_df, "maker calls", [])
    no_features_df = run_reports.summarize_search_usage(
        make_dataframe(spark, RESPONSES_SCHEMA, [response(1, 1)]),
        make_dataframe(spark, FEATURES_SCHEMA, []),
    )
    assert_rows(no_features_df, "maker calls", [("unknown", 1)])


def test_finds_boilerplate_answers(spark):
    rows = [
        *(response(n, n % 3, "Stock") for n in range(4)),
        *(response(n, 1, "Own") for n in range(4, 9)),
    ]
    result_df = answer_audits.find_boilerplate_answers(
        make_dataframe(spark, RESPONSES_SCHEMA, rows * 2), min_features=3
    )
    columns = "answer_text feature_count answer_count first_seen_at last_seen_at"
    assert_rows(result_df, columns, [("Stock", 3, 4, at(2, 1), at(2, 4))])


def test_reports_repeated_paid_calls(spark):
    usage = {"searches": 2, "input_tokens": 10, "output_tokens": None}
    rows = [
        response(1, 7, error_message=""),
        response(3, 7),
        response(4, 7),
        response(9, 7, run_id=2),
    ]
    rows += [
        response(6, 7, call_usage=usage),
        response(8, 7, error_message="", call_usage=usage),
    ]
    result_df = answer_audits.repeated_calls(
        make_dataframe(spark, RESPONSES_SCHEMA, rows * 2)
    )
    columns = "run_id answered_at repeated_calls searches input_tokens output_tokens"
    assert_rows(result_df, columns, [(1, at(2, 4), 2, 4, 20, 0)])


def test_summarizes_cited_sources(spark):
    rows = [
        response(
            1,
            1,
            blocks=make_content_with_citations(
                "News",
                "https://a.test/1",
                "https://a.test/1",
                "https://A.test:8/2",
                None,
            ),
        ),
        response(
            2,
            1,
            blocks=make_content_with_citations(
                "No new updates found",
                "https://a.test/1",
                "https://a.test/3",
                "no address",
            ),
        ),
    ]
    result_df = answer_audits.summarize_cited_sources(
        make_dataframe(spark, RESPONSES_SCHEMA, rows * 2)
    )
    assert_rows(
        result_df,
        "site page_count citations news_share",
        [("a.test", 3, 4, 0.5), ("unknown", 1, 1, 0.0)],
    )


def test_traces_news_provenance(spark):
    changes = [
        make_change_row(n, "insert", 3, news)
        for n, news in enumerate(["Found", "Too late", None, "Gone"])
    ]
    changes.append(make_change_row(3, "delete", 4, "Gone"))
    responses = [
        response(1, 0, "Found"),
        response(2, 0, blocks=make_content_with_citations("Found", "b", "a", "b")),
        response(3, 0, "Other"),
    ]
    responses.append(response(4, 1, "Too late", finished_at=at(3, 1e-6)))
    tables = (
        (CHANGES_SCHEMA, changes),
        (RESPONSES_SCHEMA, responses),
        (FEATURES_SCHEMA, [feature(1), feature(2, None)]),
    )
    assert_rows(
        answer_audits.trace_news_provenance(
            *(make_dataframe(spark, *table) for table in tables)
        ),
        "core_feature_id origin response_id source_urls",
        [
            (0, "search", 2, "a b"),
            (1, "untraced", None, None),
            (2, "first_load", None, None),
        ],
    )


def test_finds_misdated_updates(spark):
    timestamp_pairs = [
        (at(1), at(4)),
        (at(1), at(30)),
        (at(3), at(2)),
        (at(30), at(30)),
    ]
    changes = [
        make_change_row(n, change_type, 5, news_updated=timestamp)
        for n, timestamps in enumerate(timestamp_pairs)
        for change_type, timestamp in zip(
            ("update_preimage", "update_postimage"), timestamps
        )
    ]
    result_df = updates.find_misdated_updates(
        make_dataframe(spark, CHANGES_SCHEMA, changes * 2)
    )
    assert_rows(
        result_df, "core_feature_id finding", [(1, "ahead_of_commit"), (2, "backwards")]
    )


def test_commit_log_audit_and_time_travel(spark):
    commits_df = make_dataframe(
        spark,
        COMMITS_SCHEMA,
        [commit(1, 1), commit(2, 2.5), commit(3, 3), commit(4, 4, "OPTIMIZE")],
    )
    changes = [
        make_change_row(1, "insert", 1, "First"),
        make_change_row(1, "update_postimage", 2, "Second"),
        make_change_row(1, "delete", 5),
    ]
    changes = make_dataframe(spark, CHANGES_SCHEMA, changes)
    expected_findings = [(2, "times_differ"), (3, "not_in_feed"), (5, "not_in_log")]
    assert_rows(
        commits.find_commit_log_mismatches(commits_df, changes),
        "commit_version finding",
        expected_findings,
    )
    for cutoff, expected_rows in [
        (at(1), []),
        (at(2.5), [("First",)]),
        (at(9), [("Second",)]),
    ]:
        assert_rows(
            commits.table_as_of(commits_df, changes, cutoff),
            "core_feature_news",
            expected_rows,
        )
