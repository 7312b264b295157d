"""Predict the probability that searching for a feature returns news, based on previous runs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.text import manufacturer_or_unknown
from newsledger.models.store import ModelStore, with_score
from newsledger.operators.responses import RUN_ITEM_KEY, judged
from newsledger.operators.skew import salted_lookup_join
from newsledger.schemas import ID

PREDICTOR_COLUMNS = ("own_odds", "maker_odds", "failure_odds")
# Smoothing weight: a feature's own history outweighs the manufacturer prior once it is queried in more runs than this.
_PRIOR_RUNS = 3
# Sentinel id for the next run; sorts after every real run id.
_NEXT_RUN_ID = 2**63 - 1


def aggregate_run_results(responses: DataFrame, features: DataFrame) -> DataFrame:
    """Return the manufacturer, any-news flag and all-calls-failed flag per run and id. Duplicates have no effect."""
    results = (
        judged(responses)
        .groupBy(*RUN_ITEM_KEY)
        .agg(
            F.bool_or("accepted").alias("had_news"),
            F.bool_and("failed").alias("failed"),
        )
    )
    makers = features.select(ID, "car_manufacturer").distinct()
    return results.join(makers, ID, "left").select(
        *results.columns, manufacturer_or_unknown()
    )


def with_predictors(results: DataFrame) -> DataFrame:
    """Compute predictors from ``aggregate_run_results`` output, using only earlier runs to avoid target leakage."""

    def prior_sum(column: Column | str, key: str) -> Column:
        earlier_runs = (
            Window.partitionBy(key)
            .orderBy("run_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(earlier_runs), F.lit(0))

    maker_run = F.struct("maker", "run_id").alias("maker_run")
    per_maker = results.groupBy("maker", "run_id").agg(
        F.count_if("had_news").alias("news"), F.count("*").alias("ids")
    )
    maker_rate = (prior_sum("news", "maker") + 1) / (prior_sum("ids", "maker") + 2)
    maker_rates = per_maker.select(maker_run, maker_rate.alias("rate"))
    joined = salted_lookup_join(
        results.select("*", maker_run), maker_rates, "maker_run", [ID]
    )

    n_runs, n_news, n_failed = (
        prior_sum(value.cast("int"), ID)
        for value in (F.lit(1), F.col("had_news"), F.col("failed"))
    )
    rates = (
        (n_news + _PRIOR_RUNS * F.col("rate")) / (n_runs + _PRIOR_RUNS),
        F.col("rate"),
        (n_failed + 1) / (n_runs + 10),
    )
    return joined.select(
        *RUN_ITEM_KEY,
        "had_news",
        *(_log_odds(rate).alias(name) for name, rate in zip(PREDICTOR_COLUMNS, rates))
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))


def build_weighted_examples(examples: DataFrame) -> DataFrame:
    """Group examples into deterministically ordered rows weighted by ``count``. Rounding bounds the row count."""
    predictors = (F.round(name, 1).alias(name) for name in PREDICTOR_COLUMNS)
    # Add one neutral example per class as a prior, so the model can be fitted even without earlier runs.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0.0) for _ in PREDICTOR_COLUMNS), "id"
    )
    labelled = examples.select(
        *predictors, F.col("had_news").cast("bigint").alias("label")
    ).union(prior)
    return (
        labelled.groupBy(*labelled.columns)
        .count()
        .sortWithinPartitions(*labelled.columns)
    )


def train(weighted_examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the staged output of ``build_weighted_examples``."""
    stages = [
        VectorAssembler(inputCols=list(PREDICTOR_COLUMNS), outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(weighted_examples)


def score_last_run(
    store: ModelStore, responses: DataFrame, features: DataFrame
) -> DataFrame:
    """Train on all runs but the last, save the model, and score the ids of the last run."""
    results, metrics = store.stage_measured(
        aggregate_run_results(responses, features), scored_run=F.max("run_id")
    )
    return _score_run(store, store.load(results), metrics["scored_run"]).select(
        ID, "had_news", "score"
    )


def score_next_run(
    store: ModelStore, responses: DataFrame, features: DataFrame
) -> DataFrame:
    """Train on all runs so far, save the model, and predict each feature's probability of news in the next run."""
    next_run = features.select(
        F.lit(_NEXT_RUN_ID).alias("run_id"), ID, manufacturer_or_unknown()
    ).distinct()
    results = store.stage(
        aggregate_run_results(responses, features).unionByName(
            next_run, allowMissingColumns=True
        )
    )
    return _score_run(store, store.load(results), _NEXT_RUN_ID).select(ID, "score")


def _score_run(store: ModelStore, results: DataFrame, run_id: int | None) -> DataFrame:
    examples = with_predictors(results)
    target_run = F.lit(run_id)
    staged = store.stage(
        build_weighted_examples(examples.where(F.col("run_id") < target_run))
    )
    model = store.save(
        train(store.load(staged)), lambda _: {"trained_before_run": run_id}
    )
    return with_score(model, examples.where(F.col("run_id") == target_run))
