"""Column names and explicit schemas. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = "core_feature_id"
NEWS = "core_feature_news"
NEWS_UPDATED = "news_updated"
TEXT_COLUMNS = ("car_manufacturer", "car_name", "car_model", "core_feature", NEWS)
VALUE_COLUMNS = (*TEXT_COLUMNS, NEWS_UPDATED)
FEATURE_COLUMNS = (ID, *VALUE_COLUMNS)

CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"
COMMIT_TIMESTAMP = "_commit_timestamp"
CHANGE_KEY = (ID, CHANGE_TYPE, COMMIT_VERSION)
CHANGE_COLUMNS = (*FEATURE_COLUMNS, CHANGE_TYPE, COMMIT_VERSION, COMMIT_TIMESTAMP)

# Values of the change feed's ``_change_type`` column.
INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"

START = "effective_start_date"
END = "effective_end_date"
IS_CURRENT = "is_current"
SURROGATE_KEY = "surrogate_key"
START_VERSION = "start_version"
HISTORY_CHANGE = "history_change"
HISTORY_COLUMNS = (*FEATURE_COLUMNS, START, END, IS_CURRENT, SURROGATE_KEY)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base.fields if base else []), *new_fields])


def select_fields(base: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``base``."""
    return StructType([base[name] for name in names])


FEATURES_SCHEMA = schema(
    core_feature_id=BIGINT,
    car_manufacturer=TEXT,
    car_name=TEXT,
    car_model=TEXT,
    core_feature=TEXT,
    core_feature_news=TEXT,
    news_updated=TIME,
)
CHANGES_SCHEMA = schema(
    FEATURES_SCHEMA, _change_type=TEXT, _commit_version=BIGINT, _commit_timestamp=TIME
)
HISTORY_SCHEMA = schema(
    FEATURES_SCHEMA,
    effective_start_date=TIME,
    effective_end_date=TIME,
    is_current=FLAG,
    surrogate_key=BIGINT,
)
EXPORTS_SCHEMA = schema(FEATURES_SCHEMA, exported_at=TIME)
COMMITS_SCHEMA = schema(
    commit_version=BIGINT, committed_at=TIME, operation=TEXT, run_id=BIGINT
)
BLOCKS_TYPE = ArrayType(schema(type=TEXT, text=TEXT, url=TEXT))
USAGE_SCHEMA = schema(input_tokens=INT, output_tokens=INT, searches=INT)
RESPONSES_SCHEMA = schema(
    response_id=BIGINT,
    task_id=BIGINT,
    run_id=BIGINT,
    core_feature_id=BIGINT,
    requested_at=TIME,
    finished_at=TIME,
    blocks=BLOCKS_TYPE,
    error_message=TEXT,
    call_usage=USAGE_SCHEMA,
)
ANSWERS_SCHEMA = schema(RESPONSES_SCHEMA, call_status=TEXT, attempt=BIGINT)
TASKS_SCHEMA = schema(
    task_id=BIGINT,
    run_id=BIGINT,
    item_param=TEXT,
    started_at=TIME,
    ended_at=TIME,
    result_state=TEXT,
)
RUNS_SCHEMA = schema(
    run_id=BIGINT, trigger_kind=TEXT, started_at=TIME, ended_at=TIME, result_state=TEXT
)
CATALOG_SCHEMA = schema(
    entry_id=BIGINT,
    car_manufacturer=TEXT,
    models=ArrayType(TEXT),
    features=ArrayType(TEXT),
)
UPLOADS_SCHEMA = schema(upload_id=BIGINT, received_at=TIME, payload=TEXT)
LOOKUPS_SCHEMA = schema(lookup_id=BIGINT, core_feature_id=BIGINT, as_of=TIME)
PRIORITIES_SCHEMA = schema(core_feature_id=BIGINT, score=DoubleType())
REVIEWS_SCHEMA = schema(
    review_id=BIGINT, response_id=BIGINT, reviewed_at=TIME, significant=FLAG
)

INPUT_TABLE_SCHEMAS = {
    "car_features": FEATURES_SCHEMA,
    "feature_changes": CHANGES_SCHEMA,
    "feature_history": HISTORY_SCHEMA,
    "feature_exports": EXPORTS_SCHEMA,
    "table_commits": COMMITS_SCHEMA,
    "search_responses": RESPONSES_SCHEMA,
    "item_tasks": TASKS_SCHEMA,
    "job_runs": RUNS_SCHEMA,
    "maker_catalog": CATALOG_SCHEMA,
    "feature_uploads": UPLOADS_SCHEMA,
    "history_lookups": LOOKUPS_SCHEMA,
    "news_reviews": REVIEWS_SCHEMA,
}
