"""DuckDB SQL equivalents of the data quality and reconciliation queries."""

from newsledger.queries.shared_sql import (
    CALLS_CTE,
    EVENTS_CTE,
    FEATURES_CTE,
    ROW_IMAGE_EXPR,
    IS_LATEST_PER_FEATURE,
    CURRENT_SNAPSHOT_CTE,
)
from newsledger.schemas import FEATURE_COLUMNS, VALUE_COLUMNS

_FEATURE_FAILURE_CONDITIONS = {
    **{f"null_{name}": f"{name} IS NULL" for name in FEATURE_COLUMNS},
    "repeated_id": "core_feature_id IS NOT NULL AND same_id > 1",
    "conflicting_id": "core_feature_id IS NOT NULL AND varies",
}
_FEATURE_CHECKS_SQL = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS total_rows,
       count(*) FILTER ({condition}) AS failed_rows, failed_rows = 0 AS passed
FROM compared WHERE origin = '{table}'
"""
    for table in ("car_features", "feature_exports")
    for check, condition in _FEATURE_FAILURE_CONDITIONS.items()
)
FEATURE_QUALITY_CHECKS = f"""
WITH both_tables AS (
    SELECT *, 'feature_exports' AS origin FROM feature_exports
    UNION ALL SELECT *, NULL, 'car_features' FROM car_features),
compared AS (
    SELECT *, count(*) OVER w AS same_id, min({ROW_IMAGE_EXPR}) OVER w <> max({ROW_IMAGE_EXPR}) OVER w AS varies
    FROM both_tables WINDOW w AS (PARTITION BY origin, exported_at, core_feature_id))
{_FEATURE_CHECKS_SQL}"""

_HISTORY_FAILURE_CONDITIONS = {
    "many_current": "is_current AND current_rows > 1",
    "no_current": "current_rows = 0",
    "flag_mismatch": "is_current IS NULL OR is_current = (effective_end_date IS NOT NULL)",
    "null_start": "effective_start_date IS NULL",
    "start_after_end": "effective_start_date > effective_end_date",
    "overlap": "row_no IN (FROM overlapping)",
    "repeated_surrogate_key": "same_key > 1",
}
_HISTORY_CHECKS_SQL = "UNION ALL".join(f"""
SELECT '{check}' AS check_name, count(*) AS failed_rows, count(DISTINCT core_feature_id) AS failed_ids,
       count(*) = 0 AS passed
FROM counted WHERE {condition}
""" for check, condition in _HISTORY_FAILURE_CONDITIONS.items())
HISTORY_QUALITY_CHECKS = f"""
WITH counted AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, count(*) OVER (PARTITION BY surrogate_key) AS same_key,
           count(*) FILTER (is_current) OVER (PARTITION BY core_feature_id) AS current_rows
    FROM feature_history),
spans AS (
    SELECT row_no, core_feature_id, effective_start_date AS since,
           coalesce(effective_end_date, 'infinity') AS until
    FROM counted WHERE since < until),
overlapping AS (
    SELECT a.row_no FROM spans a JOIN spans b USING (core_feature_id)
    WHERE a.row_no <> b.row_no AND a.since < b.until AND b.since < a.until)
{_HISTORY_CHECKS_SQL}"""

FEED_CONTINUITY_AUDIT = f"""
WITH images AS (
    SELECT core_feature_id, _commit_version,
           max({ROW_IMAGE_EXPR}) FILTER (_change_type = 'insert') AS inserted,
           max({ROW_IMAGE_EXPR}) FILTER (_change_type = 'update_preimage') AS pre,
           max({ROW_IMAGE_EXPR}) FILTER (_change_type = 'update_postimage') AS post,
           max({ROW_IMAGE_EXPR}) FILTER (_change_type = 'delete') AS deleted
    FROM feature_changes WHERE _change_type IN ('insert', 'update_preimage', 'update_postimage', 'delete')
    GROUP BY core_feature_id, _commit_version),
steps AS (
    SELECT *, coalesce(pre, deleted) AS before_image,
           lag(coalesce(post, inserted)) OVER (PARTITION BY core_feature_id ORDER BY _commit_version) AS previous
    FROM images),
findings AS (
    SELECT core_feature_id, _commit_version, unnest([
        CASE WHEN pre IS NOT NULL AND post IS NULL THEN 'lone_preimage' END,
        CASE WHEN post IS NOT NULL AND pre IS NULL THEN 'lone_postimage' END,
        CASE WHEN before_image IS NOT NULL AND previous IS NULL THEN 'missing_insert' END,
        CASE WHEN inserted IS NOT NULL AND previous IS NOT NULL AND before_image IS NULL THEN 'missing_delete' END,
        CASE WHEN before_image <> previous THEN 'image_mismatch' END]) AS finding
    FROM steps)
SELECT * FROM findings WHERE finding IS NOT NULL
"""

_MISMATCHED_COLUMNS_SQL = ", ".join(
    f"CASE WHEN f.{name} IS DISTINCT FROM h.{name} THEN '{name}' END"
    for name in VALUE_COLUMNS
)
COMMIT_LOG_AUDIT = """
WITH in_feed AS (
    SELECT _commit_version AS commit_version, list(DISTINCT _commit_timestamp) AS times
    FROM feature_changes GROUP BY ALL)
SELECT commit_version,
       CASE WHEN operation IS NULL THEN 'not_in_log'
            WHEN times IS NULL AND operation IN ('WRITE', 'UPDATE', 'MERGE', 'DELETE') THEN 'not_in_feed'
            WHEN times <> [committed_at] THEN 'times_differ' END AS finding,
       operation, committed_at, list_min(times) AS first_feed_time, list_max(times) AS last_feed_time
FROM table_commits FULL JOIN in_feed USING (commit_version) WHERE finding IS NOT NULL
"""

HISTORY_SOURCE_DRIFT = f"""
WITH {FEATURES_CTE},
open_rows AS (
    SELECT *, count(*) OVER (PARTITION BY core_feature_id) AS n FROM feature_history WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY core_feature_id) = 1),
compared AS (
    SELECT core_feature_id, coalesce(n, 0) AS current_rows, concat_ws(',', {_MISMATCHED_COLUMNS_SQL}) AS names,
           CASE WHEN f.core_feature_id IS NULL THEN 'not_in_source' WHEN n IS NULL THEN 'no_current_row'
                WHEN n > 1 THEN 'many_current_rows' WHEN names <> '' THEN 'values_differ' END AS finding
    FROM features f FULL JOIN open_rows h USING (core_feature_id))
SELECT core_feature_id, finding, current_rows,
       CASE WHEN finding = 'values_differ' THEN names END AS differing_columns
FROM compared WHERE finding IS NOT NULL
"""

UPDATED_READBACK = f"""
WITH {CURRENT_SNAPSHOT_CTE}, {CALLS_CTE},
news AS (SELECT * FROM calls WHERE accepted QUALIFY {IS_LATEST_PER_FEATURE})
SELECT core_feature_id, core_feature, core_feature_news, news_updated,
       coalesce(core_feature_news = answer, false) AS confirmed
FROM present JOIN news USING (core_feature_id)
"""

LOST_UPDATES = f"""
WITH {CALLS_CTE}
SELECT response_id, run_id, core_feature_id, finished_at, answer AS lost_news FROM calls
WHERE accepted AND NOT EXISTS (
    FROM feature_changes c
    WHERE _change_type = 'update_postimage' AND c.core_feature_id = calls.core_feature_id
      AND core_feature_news = answer
      AND _commit_timestamp BETWEEN finished_at AND finished_at + INTERVAL 300 SECOND)
"""

RUN_COVERAGE_GAPS = f"""
WITH {EVENTS_CTE},
listed AS (
    SELECT run_id, started_at, core_feature_id FROM job_runs JOIN feed_events ON _commit_timestamp <= started_at
    GROUP BY ALL HAVING arg_max(_change_type, _commit_version) <> 'delete')
SELECT run_id, core_feature_id,
       (SELECT max(requested_at) FROM search_responses r
        WHERE r.core_feature_id = listed.core_feature_id AND requested_at < started_at) AS last_asked_at
FROM listed ANTI JOIN search_responses USING (run_id, core_feature_id)
"""
