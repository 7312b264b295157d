"""Tests that approximate aggregations stay within their stated error bounds relative to exact results."""

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from newsledger.operators.maker_reports import estimate_changed_features
from newsledger.operators.run_reports import LATENCY_QUANTILES, estimate_call_latency
from newsledger.queries.reports import approx_call_latency, approx_changed_features
from newsledger.schemas import CHANGES_SCHEMA, RESPONSES_SCHEMA
from tests.support import at, to_multiset, make_change_row, make_dataframe, response


def test_changed_feature_estimates_are_within_five_percent(spark):
    rng = random.Random(1)
    updated_ids_by_day = defaultdict(set)
    changes = [make_change_row(1, "insert", 3), make_change_row(1, "delete", 12)]
    for day, update_count in {1: 3, 2: 9_000, 7: 12_000, 8: 1, 9: 500, 30: 40}.items():
        for _ in range(update_count):
            feature_id = rng.choice(
                [1, rng.randrange(20_000) << 40, -rng.randrange(20_000)]
            )
            changes.append(make_change_row(feature_id, "update_postimage", day))
            updated_ids_by_day[at(day).date()].add(feature_id)

    estimates = to_multiset(
        estimate_changed_features(make_dataframe(spark, CHANGES_SCHEMA, changes))
    )
    assert sorted(day for day, _, _ in estimates.elements()) == sorted(
        updated_ids_by_day
    )
    for day, daily_estimate, weekly_estimate in estimates:
        weekly_ids = set().union(
            *(
                ids
                for other_day, ids in updated_ids_by_day.items()
                if 0 <= (day - other_day).days < 7
            )
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(updated_ids_by_day[day]), len(weekly_ids)), rel=0.05, abs=2
        )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark):
    rng = random.Random(2)
    calls = []
    latencies_by_run = defaultdict(list)
    for run_id, count in {1: 1, 2: 7, 3: 15_000}.items():
        for _ in range(count):
            latency = timedelta(
                seconds=rng.choice(
                    [0, rng.lognormvariate(2, 1), rng.lognormvariate(2, 1)]
                )
            )
            calls.append(
                response(
                    len(calls),
                    1,
                    run_id=run_id,
                    requested_at=at(1),
                    finished_at=at(1) + latency,
                )
            )
            latencies_by_run[run_id].append(latency.total_seconds())
    slowest_call = max(calls, key=lambda call: call["finished_at"])
    negative_latency_calls = [
        response(-run_id, 1, run_id=run_id, requested_at=at(2), finished_at=at(1))
        for run_id in (2, 4)
    ]

    report = to_multiset(
        estimate_call_latency(
            make_dataframe(
                spark,
                RESPONSES_SCHEMA,
                calls + [slowest_call] * 3_000 + negative_latency_calls,
            ).repartition(5)
        )
    )
    assert {run_id: count for run_id, count, *_ in report} == {
        run_id: len(latencies) for run_id, latencies in latencies_by_run.items()
    }
    for run_id, count, *estimates in report:
        sorted_latencies = sorted(latencies_by_run[run_id])
        for quantile, estimate in zip(LATENCY_QUANTILES.values(), estimates):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count))
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


@pytest.mark.parametrize("query", [approx_changed_features, approx_call_latency])
def test_empty_input_returns_no_estimates(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
