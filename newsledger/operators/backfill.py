"""Backfill the change feed from the stored responses of past runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsledger.functions.images import change_rows, image
from newsledger.operators.responses import RUN_ITEM_KEY, get_latest_news
from newsledger.schemas import COMMIT_TIMESTAMP, ID, NEWS, NEWS_UPDATED, COMMIT_VERSION


def compute_backfill_changes(
    features: DataFrame, responses: DataFrame, runs: DataFrame
) -> DataFrame:
    """Compute the updates for all ``runs`` (run_id, started_at and ``_commit_version``) in a single pass.

    Each preimage is the postimage from the id's previous run, so runs need not be processed sequentially.
    Each window partition contains at most one row per run.
    """
    news = (
        get_latest_news(responses, RUN_ITEM_KEY).join(runs, "run_id").join(features, ID)
    )
    new_values = F.struct(
        F.col("text").alias(NEWS), F.col("started_at").alias(NEWS_UPDATED)
    )
    prev_values = F.lag(new_values).over(Window.partitionBy(ID).orderBy(COMMIT_VERSION))
    updates = news.withColumns(
        {
            "new": new_values,
            "old": F.coalesce(prev_values, F.struct(NEWS, NEWS_UPDATED)),
        }
    )
    before, after = (
        image(**{name: F.col(side)[name] for name in (NEWS, NEWS_UPDATED)})
        for side in ("old", "new")
    )
    return updates.select(
        ID,
        change_rows(before, after),
        COMMIT_VERSION,
        F.col("started_at").alias(COMMIT_TIMESTAMP),
    )
