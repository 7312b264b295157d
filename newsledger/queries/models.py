"""Queries that train, persist and apply the update likelihood and significance models."""

from pyspark.sql import DataFrame, SparkSession

from newsledger.models import likelihood, significance
from newsledger.models.store import ModelStore
from newsledger.operators.items import work_list
from newsledger.sources.files import new_scratch_path
from newsledger.sources.inputs import read_tables


def update_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier runs and return the update probability and actual outcome for each feature in the last run."""
    store = ModelStore(spark, new_scratch_path(spark, "likelihood"))
    return likelihood.score_last_run(
        store, *read_tables(spark, data_dir, "search_responses", "car_features")
    )


def prioritized_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by update probability so that an interrupted run covers the likeliest updates first."""
    store = ModelStore(spark, new_scratch_path(spark, "likelihood"))
    responses, features = read_tables(
        spark, data_dir, "search_responses", "car_features"
    )
    priorities = store.load(
        store.stage(likelihood.score_next_run(store, responses, features))
    )
    return work_list(features, priorities=priorities)


def significance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an editor would flag each accepted response for an alert."""
    store = ModelStore(spark, new_scratch_path(spark, "significance"))
    return significance.score_news(
        store, *read_tables(spark, data_dir, "search_responses", "news_reviews")
    )
