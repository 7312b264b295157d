"""Generate seed rows for a new feature table from the manufacturer catalog."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.prompts import fill_template
from newsledger.functions.times import timestamp_literal
from newsledger.operators.ordered import OrderedGroups, RunningSum
from newsledger.operators.skew import Sample, max_rows_per_slice
from newsledger.schemas import FEATURE_COLUMNS, ID, NEWS, NEWS_UPDATED

# Placeholder news used until the first refresh. No template makes a factual claim about a car.
SEED_NEWS_TEMPLATES = (
    "Nothing is on file for {feature} yet",
    "{feature} was entered from the catalog and awaits its first search",
    "Placeholder: the desk has not looked into {feature}",
    "This line on {feature} will be replaced by a nightly run",
    "No report mentioning {feature} has been collected so far",
)
MAX_AGE_DAYS = 30


def generate_seed_rows(catalog: DataFrame, as_of: datetime, seed: int = 0) -> DataFrame:
    """Generate one row per catalog feature, with ids from 1 and a pseudorandom model, placeholder news and age.

    Entries without a manufacturer or a model are skipped. Every choice is derived from a hash of the seed and
    the id, so the output is deterministic regardless of partitioning or task retries.
    """

    def random_index(salt: str, num_choices: Column | int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), ID), F.lit(num_choices)
        ).cast("int")

    entries = catalog.select(
        "entry_id",
        "car_manufacturer",
        F.array_compact("models").alias("models"),
        F.array_compact("features").alias("features"),
    ).where(
        F.col("car_manufacturer").isNotNull()
        & (F.size("models") > 0)
        & (F.size("features") > 0)
    )
    df = _pieces(entries).select(
        "car_manufacturer",
        "models",
        "first_id",
        F.posexplode("features").alias("position", "core_feature"),
    )
    df = df.withColumn(ID, F.col("first_id") + F.col("position"))
    model = F.get("models", random_index("model", F.size("models")))
    placeholders = (
        fill_template(template, {"feature": F.col("core_feature")})
        for template in SEED_NEWS_TEMPLATES
    )
    return df.withColumns(
        {
            "car_model": model,
            "car_name": F.concat("car_manufacturer", F.lit(" "), model),
            NEWS: F.elt(
                random_index("sentence", len(SEED_NEWS_TEMPLATES)) + 1, *placeholders
            ),
            NEWS_UPDATED: timestamp_literal(as_of)
            - F.make_dt_interval(random_index("age", MAX_AGE_DAYS + 1)),
        }
    ).select(*FEATURE_COLUMNS)


def _pieces(entries: DataFrame) -> DataFrame:
    """Split feature arrays into chunks with a ``first_id`` and repartition to about one slice of ids per task.

    Arrays are counted and repartitioned before they are exploded, so the exploded rows need no shuffle.
    """
    entry_count, feature_count = entries.agg(
        F.count("*"), F.coalesce(F.sum(F.size("features")), F.lit(0))
    ).first()
    slice_size = math.ceil(max_rows_per_slice(entries.sparkSession, feature_count))
    by_entry_id = OrderedGroups(Sample.of(entries, entry_count), ["entry_id"])
    last_id = F.col("last_id")
    first_id = last_id - F.size("features") + 1
    with_last_id = by_entry_id.scan(entries, last_id=RunningSum(F.size("features")))
    sliced = with_last_id.withColumn(
        "slice",
        F.explode(
            F.sequence(F.floor(first_id / slice_size), F.floor(last_id / slice_size))
        ),
    )
    start = F.greatest(first_id, F.col("slice") * slice_size)
    end = F.least(last_id + 1, (F.col("slice") + 1) * slice_size)
    features = F.slice(
        "features", (start - first_id + 1).cast("int"), (end - start).cast("int")
    )
    chunks = sliced.withColumns({"first_id": start, "features": features})
    return chunks.repartitionById(
        feature_count // slice_size + 1, F.col("slice").cast("int")
    )
