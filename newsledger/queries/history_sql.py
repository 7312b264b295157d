"""DuckDB SQL equivalents of the history queries."""

from newsledger.queries.shared_sql import (
    EVENTS_CTE,
    EXPORTS_CTE,
    FEATURE_COLUMNS_SQL,
    FEATURES_CTE,
    HISTORY_COLUMNS_SQL,
    ROW_IMAGE_EXPR,
    NEW_KEY_PLACEHOLDER,
    NEWEST_FIRST,
)
from newsledger.schemas import TEXT_COLUMNS

_VERSION_WINDOW = "OVER (PARTITION BY core_feature_id ORDER BY _commit_version)"

_MERGE_CTES = f"""{EVENTS_CTE},
added AS (
    SELECT {FEATURE_COLUMNS_SQL}, _commit_timestamp AS effective_start_date,
           lead(_commit_timestamp) {_VERSION_WINDOW} AS effective_end_date, effective_end_date IS NULL AS is_current,
           {NEW_KEY_PLACEHOLDER} AS surrogate_key, _commit_version AS start_version
    FROM feed_events WHERE _change_type <> 'delete'),
marked AS (
    SELECT *, CASE WHEN is_current THEN (SELECT arg_min(effective_start_date, start_version) FROM added
                                         WHERE added.core_feature_id = h.core_feature_id) END AS closed_at
    FROM feature_history h),
closed AS (
    SELECT * REPLACE (closed_at AS effective_end_date, false AS is_current)
    FROM marked WHERE closed_at IS NOT NULL)"""

HISTORY_FIRST_LOAD = f"""
WITH {FEATURES_CTE}
SELECT *, news_updated AS effective_start_date, NULL::TIMESTAMP AS effective_end_date, true AS is_current,
       {NEW_KEY_PLACEHOLDER} AS surrogate_key
FROM features
"""

HISTORY_INCREMENTAL_RUN = f"""
WITH {_MERGE_CTES}
SELECT * FROM added
UNION ALL SELECT {HISTORY_COLUMNS_SQL}, NULL FROM closed
UNION ALL SELECT {HISTORY_COLUMNS_SQL}, NULL FROM marked WHERE closed_at IS NULL
"""

HISTORY_CHANGE_FEED = f"""
WITH {_MERGE_CTES}
SELECT {HISTORY_COLUMNS_SQL}, 'insert' AS history_change FROM added
UNION ALL SELECT {HISTORY_COLUMNS_SQL}, 'update_preimage' FROM marked WHERE closed_at IS NOT NULL
UNION ALL SELECT {HISTORY_COLUMNS_SQL}, 'update_postimage' FROM closed
"""

HISTORY_REPLAY = f"""
WITH {EVENTS_CTE}
SELECT {FEATURE_COLUMNS_SQL}, _commit_timestamp AS effective_start_date, effective_end_date,
       effective_end_date IS NULL AS is_current, {NEW_KEY_PLACEHOLDER} AS surrogate_key, _commit_version AS start_version
FROM (SELECT *, lead(_commit_timestamp) {_VERSION_WINDOW} AS effective_end_date FROM feed_events)
WHERE _change_type <> 'delete'
"""

HISTORY_RESTART_AFTER_STOP = f"""
WITH {EVENTS_CTE},
split AS (
    SELECT *, coalesce(_commit_version <= (SELECT max(_commit_version) FROM feature_changes
                                           WHERE _commit_timestamp < '2025-03-08'), false) AS in_snapshot
    FROM feed_events),
used AS (
    SELECT * FROM split
    QUALIFY NOT in_snapshot
         OR row_number() OVER (PARTITION BY core_feature_id, in_snapshot ORDER BY _commit_version DESC) = 1)
SELECT {FEATURE_COLUMNS_SQL}, CASE WHEN in_snapshot THEN news_updated ELSE _commit_timestamp END AS effective_start_date,
       effective_end_date, effective_end_date IS NULL AS is_current, {NEW_KEY_PLACEHOLDER} AS surrogate_key,
       _commit_version AS start_version
FROM (SELECT *, lead(_commit_timestamp) {_VERSION_WINDOW} AS effective_end_date FROM used)
WHERE _change_type <> 'delete'
"""

HISTORY_RESYNC_AFTER_RELOAD = f"""
WITH {FEATURES_CTE},
source AS (SELECT *, {ROW_IMAGE_EXPR} AS image FROM features),
compared AS (
    SELECT h.*, coalesce(is_current AND effective_end_date IS NULL AND h.image = s.image, false) AS matches
    FROM (SELECT *, {ROW_IMAGE_EXPR} AS image FROM feature_history) h LEFT JOIN source s USING (core_feature_id)),
judged AS (
    SELECT *, is_current AND NOT (matches AND row_number() OVER (
        PARTITION BY core_feature_id, matches ORDER BY effective_start_date DESC NULLS LAST, surrogate_key DESC) = 1)
        AS closes
    FROM compared)
SELECT {FEATURE_COLUMNS_SQL}, effective_start_date,
       CASE WHEN closes THEN TIMESTAMP '2025-03-01' ELSE effective_end_date END AS effective_end_date,
       CASE WHEN closes THEN false ELSE is_current END AS is_current, surrogate_key,
       CASE WHEN closes THEN 'closed' ELSE 'kept' END AS sync_action
FROM judged
UNION ALL
SELECT {FEATURE_COLUMNS_SQL}, TIMESTAMP '2025-03-01', NULL, true, {NEW_KEY_PLACEHOLDER}, 'opened'
FROM features ANTI JOIN (FROM compared WHERE matches) USING (core_feature_id)
"""

CATCH_UP_IN_BATCHES = f"""
WITH {EVENTS_CTE},
day_ends AS (SELECT DISTINCT max(_commit_version) AS to_version FROM feature_changes GROUP BY _commit_timestamp::DATE),
batches AS (
    SELECT row_number() OVER w AS batch_no, to_version, lag(to_version) OVER w AS from_version
    FROM day_ends WINDOW w AS (ORDER BY to_version)),
spans AS (
    SELECT core_feature_id, _commit_version AS opened, lead(_commit_version) {_VERSION_WINDOW} AS closed
    FROM feed_events QUALIFY _change_type <> 'delete')
SELECT batch_no, to_version,
       count(opened) FILTER (from_version IS NULL OR opened > from_version) AS rows_opened,
       count(*) FILTER (closed <= to_version AND (from_version IS NULL OR closed > from_version)) AS rows_closed,
       count(opened) AS total_records,
       count(opened) FILTER (closed IS NULL OR closed > to_version) AS current_records,
       count(DISTINCT core_feature_id) AS unique_features
FROM batches LEFT JOIN spans ON opened <= to_version GROUP BY batch_no, to_version
"""

HISTORY_SKIP_UNCHANGED = f"""
WITH {EVENTS_CTE},
compared AS (
    SELECT *, CASE WHEN _change_type <> 'delete' THEN to_json([{", ".join(TEXT_COLUMNS)}])::VARCHAR END AS texts
    FROM feed_events),
flagged AS (SELECT *, coalesce(texts = lag(texts) {_VERSION_WINDOW}, false) AS skipped FROM compared),
grouped AS (SELECT *, count(*) FILTER (NOT skipped) {_VERSION_WINDOW} AS stretch FROM flagged),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY core_feature_id, stretch) - 1 AS skipped_events
    FROM grouped QUALIFY NOT skipped)
SELECT {FEATURE_COLUMNS_SQL}, _commit_timestamp AS effective_start_date,
       lead(_commit_timestamp) {_VERSION_WINDOW} AS effective_end_date, effective_end_date IS NULL AS is_current,
       _commit_version AS start_version, skipped_events
FROM kept QUALIFY _change_type <> 'delete'
"""

HISTORY_FROM_EXPORTS = f"""
WITH {EXPORTS_CTE},
islands AS (
    SELECT *, dump_no - row_number() OVER (PARTITION BY core_feature_id, image ORDER BY dump_no) AS island
    FROM kept),
stretches AS (
    SELECT {FEATURE_COLUMNS_SQL}, min(exported_at) AS effective_start_date, max(dump_no) + 1 AS dump_no
    FROM islands GROUP BY {FEATURE_COLUMNS_SQL}, island)
SELECT {FEATURE_COLUMNS_SQL}, effective_start_date, exported_at AS effective_end_date, exported_at IS NULL AS is_current,
       {NEW_KEY_PLACEHOLDER} AS surrogate_key
FROM stretches LEFT JOIN dumps USING (dump_no)
"""

HISTORY_REPAIR = f"""
WITH kept AS (
    SELECT {FEATURE_COLUMNS_SQL}, coalesce(effective_start_date, news_updated) AS start, surrogate_key AS stored_key
    FROM feature_history WHERE start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY core_feature_id, start ORDER BY surrogate_key, {NEWEST_FIRST}) = 1),
mended AS (
    SELECT *, lead(start) OVER (PARTITION BY core_feature_id ORDER BY start) AS effective_end_date,
           row_number() OVER (PARTITION BY stored_key ORDER BY core_feature_id, start) > 1 AS rekeyed
    FROM kept)
SELECT {FEATURE_COLUMNS_SQL}, start AS effective_start_date, effective_end_date, effective_end_date IS NULL AS is_current,
       CASE WHEN rekeyed THEN {NEW_KEY_PLACEHOLDER} ELSE stored_key END AS surrogate_key, stored_key, rekeyed
FROM mended
"""

HISTORY_SURROGATE_KEYS = """
SELECT *, (SELECT coalesce(max(surrogate_key), 0) FROM feature_history)
          + row_number() OVER (ORDER BY _commit_version, core_feature_id) AS surrogate_key
FROM (SELECT DISTINCT core_feature_id, _commit_version FROM feature_changes
      WHERE _change_type IN ('insert', 'update_postimage'))
"""

HISTORY_CURRENT = """
SELECT * EXCLUDE (car_model, news_updated) FROM feature_history WHERE is_current ORDER BY core_feature_id
"""

HISTORY_FOR_FEATURE = """
SELECT *, rank() OVER (ORDER BY effective_start_date DESC NULLS LAST) AS recency
FROM feature_history WHERE core_feature_id = 1 ORDER BY recency
"""

HISTORY_SUMMARY = """
SELECT count(*) AS total_records, count(DISTINCT core_feature_id) AS unique_features,
       sum((is_current IS TRUE)::INT)::BIGINT AS current_records,
       sum((is_current IS FALSE)::INT)::BIGINT AS historical_records,
       coalesce(max(surrogate_key), 0) AS max_surrogate_key
FROM feature_history
"""

HISTORY_AS_OF_LOOKUP = f"""
WITH {EVENTS_CTE},
best AS (
    SELECT lookup_id, e.*,
           CASE WHEN l.core_feature_id IS NULL OR as_of IS NULL THEN 'invalid'
                WHEN _change_type IS NULL THEN 'absent' WHEN _change_type = 'delete' THEN 'deleted'
                ELSE 'found' END AS lookup_status
    FROM history_lookups l
    LEFT JOIN feed_events e ON e.core_feature_id = l.core_feature_id AND _commit_timestamp <= as_of
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY _commit_version DESC) = 1)
SELECT lookup_id, lookup_status, _commit_version AS start_version, _commit_timestamp AS effective_start_date,
       core_feature, core_feature_news
FROM best WHERE lookup_status = 'found'
UNION ALL SELECT lookup_id, lookup_status, NULL, NULL, NULL, NULL FROM best WHERE lookup_status <> 'found'
"""
