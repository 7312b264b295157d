"""Reconcile current history rows with a source that was dropped and reloaded, and so has no change feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.functions.images import image
from newsledger.functions.times import timestamp_literal
from newsledger.operators.history import (
    as_inserts,
    close_expired_rows,
    generate_surrogate_key,
    validity_columns,
)
from newsledger.operators.skew import Sample, salted_lookup_join
from newsledger.schemas import (
    END,
    FEATURE_COLUMNS,
    ID,
    START,
    START_VERSION,
    SURROGATE_KEY,
)


def match_open_rows_to_source(
    open_rows: DataFrame, source: DataFrame, open_count: int | None = None
) -> DataFrame:
    """Add a unique ``row_no`` to each open row and flag whether it ``matches`` the single source row for its id.

    ``row_no`` distinguishes duplicates. It is nondeterministic, so materialize the result before reusing it.
    """
    source_images = source.select(ID, image().alias("source"))
    joined = salted_lookup_join(
        open_rows,
        source_images,
        ID,
        [SURROGATE_KEY, START],
        sample=Sample.of(open_rows, open_count),
    )
    matches = F.col(END).isNull() & image().eqNullSafe(F.col("source"))
    return joined.select(
        *open_rows.columns,
        matches.alias("matches"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def resync(
    compared: DataFrame,
    source: DataFrame,
    synced_at: datetime,
    source_version: int,
    last_key: int,
) -> DataFrame:
    """Reconcile the compared rows with the source, returning the same format as ``history.merge``.

    For each id, the matching row with the latest start stays open and all other rows are closed. Unmatched
    source rows are inserted as new open rows.
    """
    latest_row_no = F.max_by("row_no", F.struct(START, SURROGATE_KEY, "row_no")).alias(
        "row_no"
    )
    latest_matches = compared.where("matches").groupBy(ID).agg(latest_row_no)
    flagged = compared.join(
        latest_matches.select("row_no", F.lit(True).alias("stays")), "row_no", "left"
    )
    with_closed_at = flagged.withColumn(
        "closed_at", F.when(F.col("stays").isNull(), timestamp_literal(synced_at))
    )
    new_rows = source.join(latest_matches, ID, "left_anti").select(
        *FEATURE_COLUMNS,
        *validity_columns(timestamp_literal(synced_at), timestamp_literal(None)),
        generate_surrogate_key(last_key).alias(SURROGATE_KEY),
        F.lit(source_version).cast("bigint").alias(START_VERSION),
    )
    return as_inserts(new_rows).unionByName(
        close_expired_rows(with_closed_at.drop("matches", "row_no", "stays"))
    )
