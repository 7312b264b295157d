"""A text-only classifier, trained on editor verdicts, that predicts which news should trigger an alert."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.models.store import ModelStore, with_score
from newsledger.operators.responses import accepted

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"
# Hold out one in five labelled responses for evaluation.
_HOLD_OUT_EVERY = 5
_HASH_BUCKETS = 1 << 16


def build_labelled_news(responses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each accepted response with its text, latest non-null ``verdict`` and dataset split (``usage_set``)."""
    latest_verdict = F.max_by(
        "significant", F.struct("reviewed_at", "review_id")
    ).alias("verdict")
    verdicts = (
        reviews.where(F.col("significant").isNotNull())
        .groupBy("response_id")
        .agg(latest_verdict)
    )
    usage_set = (
        F.when(F.col("verdict").isNull(), UNLABELED)
        .when(F.col("response_id") % _HOLD_OUT_EVERY == 0, TEST)
        .otherwise(TRAIN)
    )
    news = (
        accepted(responses)
        .select("response_id", "text")
        .dropDuplicates(["response_id"])
    )
    return news.join(verdicts, "response_id", "left").withColumn("usage_set", usage_set)


def train(examples: DataFrame) -> PipelineModel:
    """Fit a bag-of-words logistic regression on the full text. Regularization limits the impact of label noise."""
    labelled = examples.select("text", F.col("verdict").cast("bigint").alias("label"))
    # Add one empty-text example per class as a prior, so the model can be fitted even without labels.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(F.lit(""), "id")
    stages = [
        RegexTokenizer(
            inputCol="text", outputCol="words", pattern=r"[\p{L}\p{M}]+", gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        LogisticRegression(regParam=0.01, standardization=False, maxIter=20, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(labelled.union(prior))


def area_under_roc(scores: DataFrame, label_col: str) -> float:
    """Compute the ROC AUC of ``score`` against ``label_col``: 0.5 is random, 1 is perfect."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return evaluator.evaluate(
        scores.select("score", F.col(label_col).cast("double").alias("label"))
    )


def score_news(
    store: ModelStore, responses: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Train the model, save it with its test set metrics, and score every accepted response."""
    is_test = F.col("usage_set") == TEST
    staged, metrics = store.stage_measured(
        build_labelled_news(responses, reviews),
        test_rows=F.count_if(is_test),
        test_significant=F.count_if(is_test & F.col("verdict")),
    )
    news = store.load(staged)

    def evaluate_model(model: PipelineModel) -> dict:
        has_both_classes = 0 < metrics["test_significant"] < metrics["test_rows"]
        auc = (
            area_under_roc(with_score(model, news.where(is_test)), "verdict")
            if has_both_classes
            else None
        )
        log.info(
            "significance model: area under the ROC curve %s on %d test rows",
            auc,
            metrics["test_rows"],
        )
        return {**metrics, "test_auc": auc}

    model = store.save(train(news.where(F.col("usage_set") == TRAIN)), evaluate_model)
    return with_score(model, news).select(
        "response_id", "verdict", "usage_set", "score"
    )
