"""Build the work items and request prompts for a refresh run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.prompts import prompt
from newsledger.functions.text import parse_id
from newsledger.operators.ordered import with_row_number
from newsledger.operators.skew import Sample, salted_lookup_join
from newsledger.schemas import FEATURE_COLUMNS, ID

FOUND = "found"


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Keep one row per id. Retried appends produce exact duplicates, so it does not matter which row is kept."""
    return features.select(*FEATURE_COLUMNS).dropDuplicates([ID])


def get_feature_by_id(features: DataFrame, feature_id: int) -> DataFrame:
    """Return the row for ``feature_id``, if any. The predicate is pushed down to the Parquet scan."""
    return deduplicate_features(features.where(F.col(ID) == feature_id))


def work_list(
    features: DataFrame,
    row_count: int | None = None,
    priorities: DataFrame | None = None,
) -> DataFrame:
    """Build one work item per distinct id, numbered in ascending order, with the id as a string ``item_param``.

    With ``priorities`` (ids and their ``score``), unscored ids come first, then the rest by descending score.
    """
    ids = features.select(ID).distinct()
    if priorities is None:
        items = with_row_number(ids, [ID], "item_no", Sample.of(features, row_count))
    else:
        scored = ids.join(
            priorities.groupBy(ID).agg(F.max("score").alias("score")), ID, "left"
        )
        items = with_row_number(
            scored, [-F.col("score"), ID], "item_no", Sample.of(scored, row_count)
        )
    return items.withColumn("item_param", F.col(ID).cast("string"))


def prioritize_pending_items(
    items: DataFrame, requested_items: DataFrame, item_count: int
) -> DataFrame:
    """Score pending work items above those already requested, preserving the order within each group."""
    with_delay = items.join(
        requested_items.select(ID, F.lit(item_count).alias("delay")), ID, "left"
    )
    return with_delay.select(
        ID, (-F.col("item_no") - F.coalesce("delay", F.lit(0))).alias("score")
    )


def resolve_parameters(parameters: DataFrame, features: DataFrame) -> DataFrame:
    """Resolve each distinct ``item_param`` to an id, with status 'found', 'not_found' or 'bad_param'."""
    parameter = F.col("item_param")
    parsed = (
        parameters.select(parameter.cast("string"))
        .distinct()
        .withColumn(ID, parse_id(parameter))
    )
    joined = salted_lookup_join(
        parsed, features.select(ID, F.lit(True).alias("known")), ID, ["item_param"]
    )
    return joined.select("item_param", ID, _lookup_status())


def prompts(features: DataFrame) -> DataFrame:
    """Return the prompt for each id. It is rendered after the shuffle because it is the widest column."""
    return deduplicate_features(features).select(ID, prompt())


def requests(items: DataFrame, features: DataFrame, run_id: int) -> DataFrame:
    """Build one request per work item. ``features`` must have one row per id."""
    return items.join(features, ID).select(
        F.col("item_no").alias("task_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        ID,
        prompt(),
    )


def resolve_tasks(tasks: DataFrame, features: DataFrame) -> DataFrame:
    """Join each task to the feature its parameter refers to, or flag it as 'bad_param' or 'not_found'."""
    parsed = tasks.select("task_id", parse_id(F.col("item_param")).alias(ID))
    joined = salted_lookup_join(
        parsed,
        deduplicate_features(features).withColumn("known", F.lit(True)),
        ID,
        ["task_id"],
    )
    return joined.select("task_id", _lookup_status(), *FEATURE_COLUMNS)


def _lookup_status() -> Column:
    status = (
        F.when(F.col(ID).isNull(), "bad_param")
        .when(F.col("known"), FOUND)
        .otherwise("not_found")
    )
    return status.alias("lookup_status")
