"""Validate and deduplicate uploads before they are loaded into the feature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.functions.payloads import (
    decode_fields,
    has_required_fields,
    parse_fields,
    parse_single_object,
)
from newsledger.schemas import FEATURE_COLUMNS, ID

LOADED = "loaded"
DUPLICATE_ID = "duplicate_id"


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add each payload's ``fault`` ('malformed', 'missing_field', 'bad_value' or null) and decoded ``row``."""
    payload = F.col("payload")
    parsed = uploads.withColumns(
        {"object": parse_single_object(payload), "fields": parse_fields(payload)}
    )
    decoded = parsed.withColumn("row", decode_fields(F.col("fields"), F.col("object")))
    validation_error = (
        F.when(F.col("object").isNull(), "malformed")
        .when(~has_required_fields(F.col("object")), "missing_field")
        .when(~has_required_fields(F.col("row")), "bad_value")
    )
    # The inline generator blocks predicate pushdown. Pushed-down filters would parse the payload once per column.
    return decoded.select(
        *uploads.columns,
        F.inline(F.array(F.struct(validation_error.alias("fault"), "row")))
    )


def get_loadable_uploads(uploads: DataFrame, features: DataFrame) -> DataFrame:
    """Return upload_id and the feature columns of the earliest valid upload for each id not in ``features``."""
    valid_uploads = (
        validate_uploads(uploads)
        .where(F.col("fault").isNull())
        .select("upload_id", "received_at", "row.*")
    )
    earliest_upload = F.min_by(
        F.struct("upload_id", *FEATURE_COLUMNS), F.struct("received_at", "upload_id")
    )
    deduplicated = valid_uploads.groupBy(ID).agg(earliest_upload.alias("first"))
    return deduplicated.join(features.select(ID), ID, "left_anti").select("first.*")


def get_rejected_uploads(uploads: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return uploads not in ``loaded``, deduplicated by upload_id, with their payload and rejection reason (``verdict``)."""
    rejected = uploads.dropDuplicates(["upload_id"]).join(
        loaded.select("upload_id"), "upload_id", "left_anti"
    )
    return validate_uploads(rejected).select(
        *uploads.columns, F.coalesce("fault", F.lit(DUPLICATE_ID)).alias("verdict")
    )
