"""Edge case tests for the column expressions."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsledger.functions import answers, text, times
from newsledger.functions.prompts import PROMPT_TEMPLATE, prompt
from newsledger.limits import Limits
from newsledger.schemas import FEATURES_SCHEMA, RESPONSES_SCHEMA, TEXT, TIME, schema
from tests.support import assert_rows, feature, make_dataframe, response

# The second timestamp falls in a daylight saving time gap, so it does not exist in the session time zone.
TIMESTAMPS = [
    datetime(2025, 3, 1),
    datetime(2025, 3, 9, 2, 30, 0, 120_000),
    datetime(1, 1, 1, 0, 0, 0, 1),
    datetime.max,
]


def assert_function_results(spark, function, cases: dict, data_type=TEXT):
    input_df = make_dataframe(
        spark, schema(value=data_type), [{"value": value} for value in cases]
    )
    assert_rows(
        input_df.withColumn("result", function(F.col("value"))),
        "value result",
        cases.items(),
    )


def test_parse_id_accepts_only_plain_64_bit_integers(spark):
    valid = {
        "7": 7,
        " +007\r\n": 7,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [None, "", "+", "7.0", "1e3", "7L", "1 2", "٣", "7\x0b", str(2**63)]
    assert_function_results(spark, text.parse_id, valid | dict.fromkeys(invalid))


def test_wording_normalizes_only_whitespace_and_ascii_case(spark):
    assert_function_results(
        spark,
        text.wording,
        {" Re\tCALL\r\n": "recall", "É\u00a0K": "É\u00a0k", "": "", None: None},
    )


def test_extracts_host_name_from_url(spark):
    cases = {
        "https://me@A.example:80/x@y": "a.example",
        "ftp://b.example": "b.example",
        "b.example": None,
        "": None,
    }
    assert_function_results(spark, text.host_name, cases)


def test_is_void_detects_null_blank_and_placeholder_news(spark):
    void_cases = dict.fromkeys([None, "", " \t\r\n", answers.PLACEHOLDER], True)
    assert_function_results(
        spark,
        answers.is_void,
        void_cases | dict.fromkeys(["\u00a0", f"{answers.PLACEHOLDER}."], False),
    )


def test_timestamp_formatting_matches_python_isoformat(spark):
    assert_function_results(
        spark, times.iso_text, {ts: ts.isoformat() for ts in TIMESTAMPS}, TIME
    )
    assert_function_results(
        spark,
        times.microsecond_text,
        {ts: ts.isoformat(" ", "microseconds") for ts in TIMESTAMPS},
        TIME,
    )


def test_prompt_rendering_matches_python_str_format(spark):
    rows = [
        feature(n, "It's {car_name} C:\\new %s", news_updated=ts)
        for n, ts in enumerate(TIMESTAMPS)
    ]
    rows.append(feature(9, None, car_model=None, news_updated=None))
    prompts_df = make_dataframe(spark, FEATURES_SCHEMA, rows).select(prompt())
    assert_rows(
        prompts_df, "prompt", [(PROMPT_TEMPLATE.format(**row),) for row in rows]
    )


def test_first_and_last_text_skip_blocks_without_text(spark):
    blocks = [
        None,
        {"url": "u"},
        {"text": "b"},
        {"text": "a"},
        {"text": "b"},
        {"text": ""},
        {"url": "u"},
    ]
    responses_df = make_dataframe(
        spark,
        RESPONSES_SCHEMA,
        [response(1, 1, blocks=value) for value in (blocks, blocks[:2], [], None)],
    )
    texts_df = responses_df.select(
        answers.first_text().alias("first"), answers.last_text().alias("last")
    )
    assert_rows(
        texts_df, "first last", [("b", ""), (None, None), (None, None), (None, None)]
    )


def test_outcome_markers_are_detected_anywhere_in_long_text(spark):
    cases = {
        "x" * 50_000 + marker: outcome
        for marker, outcome in [("Error:", "error_text"), ("error:", "update")]
    }
    cases |= {
        "Error: No new updates found": "no_update",
        " ": "update",
        "": "empty",
        None: "no_response",
    }
    responses_df = make_dataframe(
        spark, RESPONSES_SCHEMA, [response(1, 1, value) for value in cases]
    ).withColumn("text", answers.first_text())
    assert_rows(
        responses_df.withColumn("outcome", answers.outcome(F.col("text"))),
        "text outcome",
        cases.items(),
    )


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Limits(calls_at_once=0)
