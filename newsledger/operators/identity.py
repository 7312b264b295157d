"""Entity resolution: find ids that refer to the same feature."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsledger.functions.text import normalize_name
from newsledger.operators.components import find_component_roots
from newsledger.operators.skew import Sample, salted_lookup_join
from newsledger.schemas import ID
from newsledger.sources.files import written

MATCH_KEY_COLUMNS = ("car_manufacturer", "car_model", "core_feature")


def resolve_identities(feed: DataFrame, scratch_path: str) -> DataFrame:
    """Group ids that have ever shared a manufacturer, model and feature name, directly or transitively.

    Each id is linked only to the minimum id of each of its match keys, which avoids a pair explosion on common keys.
    """
    id_keys = feed.select(ID, *MATCH_KEY_COLUMNS).distinct().select(ID, _match_key())
    match_keys, counts = written(id_keys, f"{scratch_path}/labels", rows=F.count("*"))
    valid_keys = match_keys.dropna()
    id_ranges = valid_keys.groupBy("label").agg(
        F.min(ID).alias("neighbour"), F.max(ID).alias("highest")
    )
    shared_keys = id_ranges.where("neighbour < highest").drop("highest")
    edges = salted_lookup_join(
        valid_keys,
        shared_keys,
        "label",
        [ID],
        "inner",
        Sample.of(valid_keys, counts["rows"]),
    )
    roots = find_component_roots(edges.select(F.col(ID).alias("node"), "neighbour"))

    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = salted_lookup_join(roots, sizes, "root", ["node"]).unionByName(
        sizes.withColumn("node", F.col("root"))
    )
    return (
        match_keys.select(ID)
        .distinct()
        .join(members.withColumnRenamed("node", ID), ID, "left")
        .select(
            ID,
            F.coalesce("root", ID).alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def _match_key() -> Column:
    """Return a struct of the normalized match key columns, or null if any is missing."""
    normalized = [normalize_name(F.col(name)).alias(name) for name in MATCH_KEY_COLUMNS]
    return F.when(F.concat(*normalized).isNotNull(), F.struct(*normalized)).alias(
        "label"
    )
