"""Tests that evaluate the models on held-out data."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from newsledger.models import likelihood, significance
from newsledger.models.store import ModelStore, with_score
from newsledger.queries import models
from newsledger.queries.shared_sql import CALLS_CTE
from newsledger.sources.inputs import read_tables
from tests.support import to_multiset, feature, response, run_sql, write_tables


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the fraction of positive-negative pairs in which the positive scores higher."""
    labels = labels.astype(bool)
    num_positive = labels.sum()
    num_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


def test_likelihood_model_meets_auc_and_calibration_thresholds_on_last_run(
    spark, sample_data
):
    rows = (
        models.update_likelihood_model(spark, str(sample_data / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    assert len(rows) >= 500 and rows["core_feature_id"].is_unique
    assert area_under_roc(rows["score"], rows["had_news"]) >= 0.70
    assert rows["score"].mean() == pytest.approx(rows["had_news"].mean(), abs=0.08)


def test_last_run_responses_and_duplicates_do_not_affect_scores(spark, store, odd_dir):
    def get_scores(response_log):
        return dict(
            likelihood.score_last_run(store, response_log, features)
            .select("core_feature_id", "score")
            .collect()
        )

    responses, features = read_tables(
        spark, odd_dir, "search_responses", "car_features"
    )
    in_last_run = F.col("run_id") == responses.agg(F.max("run_id")).first()[0]
    with_errors = responses.withColumn(
        "error_message", F.when(in_last_run, "busy").otherwise(F.col("error_message"))
    )
    expected = get_scores(responses)
    assert expected and all(0 < score < 1 for score in expected.values())
    assert get_scores(
        with_errors.union(with_errors.where("run_id = 1"))
    ) == pytest.approx(expected)


def test_features_with_frequent_news_are_prioritized(spark, tmp_path):
    def make_response(feature_id, run_id):
        text = (
            "Fresh news"
            if (feature_id < 10) == (run_id != feature_id % 8)
            else "No new updates found."
        )
        return response(100 * feature_id + run_id, feature_id, text, run_id=run_id)

    responses = [
        make_response(feature_id, run_id)
        for feature_id in range(21)
        for run_id in range(8)
    ]
    features = [
        *map(feature, range(20)),
        feature(0),
        feature(99, None, car_manufacturer=None),
    ]
    work_list = models.prioritized_work_list(
        spark, write_tables(tmp_path, search_responses=responses, car_features=features)
    )
    rows = work_list.orderBy("item_no").toArrow().to_pandas()
    assert (
        rows["item_no"].tolist() == list(range(1, 22))
        and rows["score"].is_monotonic_decreasing
    )
    assert (sorted(rows["core_feature_id"][:10]), rows["core_feature_id"][10]) == (
        list(range(10)),
        99,
    )


def test_significance_model_is_trained_saved_and_evaluated(spark, store, sample_data):
    tables = read_tables(
        spark, str(sample_data / "sf0.01"), "search_responses", "news_reviews"
    )
    rows = significance.score_news(store, *tables).toArrow().to_pandas()
    held_out = rows[rows["usage_set"] == "test"]
    auc = area_under_roc(held_out["score"], held_out["verdict"])
    assert len(held_out) >= 100 and auc >= 0.78
    assert store.head().info["test_auc"] == pytest.approx(auc, abs=0.01)

    rescored = (
        with_score(store.model(), significance.build_labelled_news(*tables))
        .toArrow()
        .to_pandas()
    )
    assert dict(zip(rescored["response_id"], rescored["score"])) == dict(
        zip(rows["response_id"], rows["score"])
    )
    assert (rescored.groupby("text")["score"].nunique() == 1).all()


def test_held_out_labels_do_not_affect_scores(spark, store, odd_dir):
    responses, reviews = read_tables(spark, odd_dir, "search_responses", "news_reviews")
    flipped = reviews.withColumn(
        "significant", F.col("significant") != (F.col("response_id") % 5 == 0)
    )
    baseline_scores, flipped_scores = (
        significance.score_news(store, responses, labels)
        for labels in (reviews, flipped)
    )
    scores = [
        dict(rows.select("response_id", "score").collect())
        for rows in (baseline_scores, flipped_scores)
    ]
    assert scores[0] == pytest.approx(scores[1])

    latest_labels_sql = f"""
        WITH {CALLS_CTE}
        SELECT response_id, last(significant ORDER BY reviewed_at, review_id) FILTER (significant IS NOT NULL)
        FROM calls LEFT JOIN news_reviews USING (response_id) WHERE accepted GROUP BY response_id"""
    assert to_multiset(baseline_scores, "response_id", "verdict") == to_multiset(
        run_sql(odd_dir, latest_labels_sql)
    )


@pytest.mark.parametrize(
    "query", [models.update_likelihood_model, models.significance_classifier]
)
def test_score_defaults_to_one_half_without_training_data(spark, tmp_path, query):
    (row,) = query(
        spark, write_tables(tmp_path, search_responses=[response(1, 1)])
    ).collect()
    assert row.score == pytest.approx(0.5)
