"""Jobs that load data into the feature table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsledger.operators.exports import compute_upsert_changes, get_rows_without_id
from newsledger.operators.seed import generate_seed_rows
from newsledger.operators.uploads import (
    LOADED,
    get_loadable_uploads,
    get_rejected_uploads,
)
from newsledger.schemas import (
    BIGINT,
    CHANGE_TYPE,
    FEATURE_COLUMNS,
    FEATURES_SCHEMA,
    INSERT,
    TEXT,
    UPLOADS_SCHEMA,
    schema,
)
from newsledger.sources.feature_table import FeatureTable
from newsledger.sources.inputs import read_upload_files
from newsledger.sources.versioned import Commit, Part
from newsledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LOAD = "LOAD"
_LOAD_PART_SCHEMAS = {
    "loaded": schema(FEATURES_SCHEMA, upload_id=BIGINT),
    "quarantine": schema(UPLOADS_SCHEMA, verdict=TEXT),
}


def seed_feature_table(
    warehouse: Warehouse, catalog: DataFrame, as_of: datetime, seed: int = 0
) -> int:
    """Overwrite the feature table with seed rows from the catalog and return the number of rows read back."""
    warehouse.create_namespace()
    table = warehouse.features
    inserts = generate_seed_rows(catalog, as_of, seed).withColumn(
        CHANGE_TYPE, F.lit(INSERT)
    )
    table.commit(table.create(not_null=True, at=as_of), inserts, "WRITE", as_of)
    row_count = table.read().count()
    log.info("set up %s with %d rows", table.path, row_count)
    return row_count


def load_uploads(
    table: FeatureTable, landing_path: str, committed_at: datetime | None = None
) -> Commit:
    """Append the valid uploads from ``landing_path`` and quarantine the rest in a single commit.

    The commit also records which uploads were processed, so reruns and later loads skip them.
    """
    base = table.latest() or table.create(not_null=True)
    processed_ids = read_upload_verdicts(table).select("upload_id")
    uploads = read_upload_files(table.spark, landing_path).join(
        processed_ids, "upload_id", "left_anti"
    )
    loaded, loaded_counts = table.stage_measured(
        get_loadable_uploads(uploads, table.read(base.version)), rows=F.count("*")
    )
    quarantine, rejected_counts = table.stage_measured(
        get_rejected_uploads(uploads, table.load(loaded)), rows=F.count("*")
    )
    log.info(
        "%d uploads to load and %d to quarantine",
        loaded_counts["rows"],
        rejected_counts["rows"],
    )
    if not loaded_counts["rows"] and not rejected_counts["rows"]:
        return base
    inserts = table.load(loaded).withColumn(CHANGE_TYPE, F.lit(INSERT))
    info = {"quarantined": rejected_counts["rows"]}
    return table.commit(
        base, inserts, _LOAD, committed_at, info, loaded=loaded, quarantine=quarantine
    )


def read_quarantined_uploads(table: FeatureTable) -> DataFrame:
    """Return the rejected uploads from all loads, with their payload and verdict."""
    return _read_part_across_loads(table, "quarantine")


def read_upload_verdicts(table: FeatureTable) -> DataFrame:
    """Return every processed upload with its verdict and, if it was loaded, its feature columns."""
    loaded = _read_part_across_loads(table, "loaded").select(
        "upload_id", F.lit(LOADED).alias("verdict"), *FEATURE_COLUMNS
    )
    return loaded.unionByName(
        read_quarantined_uploads(table).select("upload_id", "verdict"),
        allowMissingColumns=True,
    )


def _read_part_across_loads(table: FeatureTable, part_name: str) -> DataFrame:
    parts = (
        commit.parts[part_name]
        for commit in table.commits()
        if commit.operation == _LOAD
    )
    return table.load(sum(parts, Part.of(_LOAD_PART_SCHEMAS[part_name])))


def merge_exports(
    table: FeatureTable, exports: DataFrame, committed_at: datetime | None = None
) -> Commit:
    """Upsert exported rows into the table as a single version. Rows without an id are quarantined."""
    base = table.head()
    changes = compute_upsert_changes(table.read(base.version), exports)
    return table.commit(
        base,
        changes,
        "MERGE",
        committed_at,
        quarantine=table.stage(get_rows_without_id(exports)),
    )
