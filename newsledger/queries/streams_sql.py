"""DuckDB SQL queries that reproduce the final output tables of the streaming jobs."""

from newsledger.queries.history_sql import HISTORY_REPLAY
from newsledger.queries.shared_sql import (
    CALLS_CTE,
    CHANGES_CTE,
    FEATURE_COLUMNS_SQL,
    FEATURES_CTE,
    IS_LATEST_PER_FEATURE,
    CURRENT_SNAPSHOT_CTE,
)

STREAM_HISTORY = HISTORY_REPLAY

STREAM_TABLE_MIRROR = f"""
WITH {CURRENT_SNAPSHOT_CTE}
SELECT {FEATURE_COLUMNS_SQL}, _commit_version AS last_version, false AS is_deleted FROM present
UNION ALL
SELECT core_feature_id, NULL, NULL, NULL, NULL, NULL, NULL, _commit_version, true
FROM latest WHERE _change_type = 'delete'
"""

STREAM_UPDATE_DIGEST = f"""
WITH {CHANGES_CTE}
SELECT core_feature_id, post._commit_timestamp::DATE AS alert_day, count(*) AS news_changes,
       first(pre.core_feature_news ORDER BY _commit_version) AS old_news,
       last(post.core_feature_news ORDER BY _commit_version) AS new_news
FROM changes pre JOIN changes post USING (core_feature_id, _commit_version)
WHERE pre._change_type = 'update_preimage' AND post._change_type = 'update_postimage'
  AND pre.core_feature_news IS DISTINCT FROM post.core_feature_news
GROUP BY ALL
"""

STREAM_APPLY_RESPONSES = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
fresh AS (
    SELECT core_feature_id, answer, finished_at, count(*) OVER (PARTITION BY core_feature_id) AS n
    FROM calls JOIN features USING (core_feature_id)
    WHERE accepted AND (news_updated IS NULL OR finished_at > news_updated) QUALIFY {IS_LATEST_PER_FEATURE})
SELECT f.* REPLACE (coalesce(answer, core_feature_news) AS core_feature_news,
                    coalesce(finished_at, news_updated) AS news_updated),
       coalesce(n, 0) AS fresh_answers
FROM features f LEFT JOIN fresh USING (core_feature_id)
"""

STREAM_CALL_HEALTH = f"""
WITH {CALLS_CTE}
SELECT time_bucket(INTERVAL 10 MINUTE, finished_at) AS window_start, count(*) AS calls,
       count(*) FILTER (failed) AS failed_calls, coalesce(sum(call_usage.searches), 0)::BIGINT AS searches,
       avg(failed::INT) > 0.5 AS outage
FROM calls GROUP BY window_start
"""

STREAM_UNANSWERED_TASKS = f"""
WITH {CALLS_CTE}
SELECT t.task_id, t.run_id, item_param, started_at, count(response_id) AS failed_calls
FROM item_tasks t
LEFT JOIN calls c ON c.task_id = t.task_id AND finished_at BETWEEN started_at AND started_at + INTERVAL 300 SECOND
GROUP BY ALL HAVING count(*) FILTER (NOT failed) = 0
"""
