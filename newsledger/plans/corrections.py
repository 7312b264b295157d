"""Jobs that revert bad changes to the feature table. Each commits one new version and leaves earlier ones intact."""

from datetime import datetime

from pyspark.sql import functions as F

from newsledger.functions.answers import is_void
from newsledger.operators.feed import diff_snapshots
from newsledger.operators.responses import build_news_updates
from newsledger.operators.skew import prefilter_by_keys
from newsledger.operators.updates import find_placeholder_news
from newsledger.schemas import ID, NEWS
from newsledger.sources.feature_table import FeatureTable
from newsledger.sources.versioned import Commit

FINDINGS = "findings"


def restore(
    table: FeatureTable, version: int | None, committed_at: datetime | None = None
) -> Commit:
    """Restore the table to ``version``, or to its initial empty state if ``version`` is None."""
    base = table.head()
    current = table.read(base.version)
    target = current.limit(0) if version is None else table.read(version)
    return table.commit(
        base,
        diff_snapshots(current, target),
        "RESTORE",
        committed_at,
        {"restored_version": version},
    )


def revert_void_news(
    table: FeatureTable, committed_at: datetime | None = None
) -> Commit:
    """Restore the last valid news for features whose current news is a placeholder.

    The commit's ``findings`` part lists all such features, including those that never had valid news.
    """
    base = table.head()
    features = table.read(base.version)
    feed = table.changes(up_to=base.version)
    placeholder_ids = features.where(is_void(F.col(NEWS))).select(ID)
    findings = table.stage(
        find_placeholder_news(
            prefilter_by_keys(feed, placeholder_ids, placeholder_ids.count())
        )
    )
    restored_news = (
        table.load(findings)
        .withColumnRenamed("restored_news", "text")
        .where(F.col("text").isNotNull())
    )
    changes = build_news_updates(
        features, restored_news, F.col("restored_news_updated")
    )
    return table.commit(base, changes, "UPDATE", committed_at, **{FINDINGS: findings})
