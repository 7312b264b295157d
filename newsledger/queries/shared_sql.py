"""Column lists and common table expressions (CTEs) shared by the DuckDB SQL queries."""

from newsledger.schemas import (
    FEATURE_COLUMNS,
    HISTORY_COLUMNS,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
)

FEATURE_COLUMNS_SQL = ", ".join(FEATURE_COLUMNS)
VALUE_COLUMNS_SQL = ", ".join(VALUE_COLUMNS)
HISTORY_COLUMNS_SQL = ", ".join(HISTORY_COLUMNS)
ROW_IMAGE_EXPR = f"to_json([{', '.join(TEXT_COLUMNS)}, news_updated::VARCHAR])::VARCHAR"
NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("news_updated", *TEXT_COLUMNS)
)
WHITESPACE_SQL = "(' ' || chr(9) || chr(13) || chr(10))"
MANUFACTURER_EXPR = "coalesce(car_manufacturer, 'unknown')"
# Placeholder for a new surrogate key. Any unique value greater than all existing keys is valid.
NEW_KEY_PLACEHOLDER = "NULL::BIGINT /* a new key */"

FEATURES_CTE = "features AS (SELECT DISTINCT * FROM car_features)"

CHANGES_CTE = "changes AS (SELECT DISTINCT * FROM feature_changes)"

EVENTS_CTE = """feed_events AS (
    SELECT * FROM feature_changes WHERE _change_type IN ('update_postimage', 'insert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY core_feature_id, _commit_version
        ORDER BY CASE _change_type WHEN 'update_postimage' THEN 1 WHEN 'insert' THEN 2 ELSE 3 END) = 1)"""

CURRENT_SNAPSHOT_CTE = f"""{EVENTS_CTE},
latest AS (
    SELECT * FROM feed_events
    QUALIFY row_number() OVER (PARTITION BY core_feature_id ORDER BY _commit_version DESC) = 1),
present AS (SELECT * FROM latest WHERE _change_type <> 'delete')"""

CALLS_CTE = """texts AS (
    SELECT *, [block.text FOR block IN blocks IF block.text IS NOT NULL] AS all_texts
    FROM search_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1),
calls AS (
    SELECT *, all_texts[1] AS answer, error_message IS NOT NULL AS failed,
           coalesce(NOT failed AND answer <> '' AND NOT contains(answer, 'No new updates found')
                    AND NOT contains(answer, 'Error:'), false) AS accepted
    FROM texts)"""

IS_LATEST_PER_FEATURE = "row_number() OVER (PARTITION BY core_feature_id ORDER BY finished_at DESC, response_id DESC) = 1"

EXPORTS_CTE = f"""dumps AS (
    SELECT exported_at, row_number() OVER (ORDER BY exported_at) AS dump_no
    FROM (SELECT DISTINCT exported_at FROM feature_exports)),
kept AS (
    SELECT *, {ROW_IMAGE_EXPR} AS image FROM feature_exports JOIN dumps USING (exported_at)
    WHERE core_feature_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dump_no, core_feature_id ORDER BY {NEWEST_FIRST}) = 1)"""


def iso_timestamp_sql(column: str, separator: str) -> str:
    """Build a SQL expression that formats a timestamp as an ISO string, with microseconds only if nonzero."""
    return (
        f"replace(strftime({column}, '%Y-%m-%d{separator}%H:%M:%S.%f'), '.000000', '')"
    )
