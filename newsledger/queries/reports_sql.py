"""DuckDB SQL equivalents of the report queries that have exact results."""

from newsledger.queries.shared_sql import (
    CALLS_CTE,
    CHANGES_CTE,
    EVENTS_CTE,
    FEATURES_CTE,
    MANUFACTURER_EXPR,
    CURRENT_SNAPSHOT_CTE,
)

DAILY_UPDATE_DASHBOARD = f"""
WITH {CHANGES_CTE},
per_day AS (
    SELECT _commit_timestamp::DATE AS commit_day, {MANUFACTURER_EXPR} AS maker,
           count(*) FILTER (_change_type = 'insert') AS inserts,
           count(*) FILTER (_change_type = 'update_postimage') AS updates,
           count(*) FILTER (_change_type = 'delete') AS deletes,
           count(DISTINCT core_feature_id) AS features_changed
    FROM changes WHERE _change_type IN ('insert', 'update_postimage', 'delete') GROUP BY ALL)
SELECT *, (SELECT sum(updates) FROM per_day other
           WHERE other.maker = d.maker AND d.commit_day - other.commit_day BETWEEN 0 AND 6)::BIGINT AS updates_7d
FROM per_day d
"""

DAILY_LIVE_FEATURES = f"""
WITH {EVENTS_CTE},
states AS (
    SELECT * FROM (SELECT DISTINCT _commit_timestamp::DATE AS commit_day FROM feature_changes)
    JOIN feed_events ON _commit_timestamp::DATE <= commit_day
    QUALIFY row_number() OVER (PARTITION BY commit_day, core_feature_id ORDER BY _commit_version DESC) = 1)
SELECT commit_day, {MANUFACTURER_EXPR} AS maker, count(*) AS live_features
FROM states WHERE _change_type <> 'delete' GROUP BY ALL
"""

NEWS_STALENESS_BY_MAKER = f"""
WITH {CURRENT_SNAPSHOT_CTE},
ages AS (
    SELECT {MANUFACTURER_EXPR} AS maker, (epoch_us(TIMESTAMP '2025-03-15') - epoch_us(news_updated)) / 86400e6 AS age
    FROM present)
SELECT maker, count(*) AS feature_count, count(*) - count(age) AS undated, count(*) FILTER (age > 7) AS stale,
       median(age) AS median_age_days, max(age) AS max_age_days
FROM ages GROUP BY maker
"""

MOST_UPDATED_FEATURES = f"""
WITH {CHANGES_CTE},
counted AS (
    SELECT {MANUFACTURER_EXPR} AS maker, core_feature_id, core_feature, count(*) OVER (PARTITION BY core_feature_id) AS updates
    FROM changes WHERE _change_type = 'update_postimage'
    QUALIFY row_number() OVER (PARTITION BY core_feature_id ORDER BY _commit_version DESC) = 1)
SELECT maker, row_number() OVER (PARTITION BY maker ORDER BY updates DESC, core_feature_id) AS place,
       core_feature_id, core_feature, updates
FROM counted QUALIFY place <= 3
"""

FEATURE_MAKER_COMPARISON = f"""
WITH {FEATURES_CTE},
named AS (
    SELECT *, lower(regexp_replace(trim(core_feature, ' '), ' +', ' ', 'g')) AS feature_name,
           nullif(lower(regexp_replace(trim(car_manufacturer, ' '), ' +', ' ', 'g')), '') AS maker
    FROM features WHERE feature_name <> '')
SELECT feature_name, count(*) OVER w AS feature_count, count(DISTINCT maker) OVER w AS maker_count,
       core_feature_id AS newest_id, car_name AS newest_car, core_feature_news AS newest_news
FROM named WINDOW w AS (PARTITION BY feature_name)
QUALIFY row_number() OVER (PARTITION BY feature_name ORDER BY news_updated DESC NULLS LAST, core_feature_id) = 1
"""

RUN_OUTCOME_REPORT = f"""
WITH {CALLS_CTE},
items AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (result_state IS DISTINCT FROM 'success') AS unsuccessful,
           count(*) FILTER (result_state = 'success' AND task_id IN (SELECT task_id FROM calls)
                            AND task_id NOT IN (SELECT task_id FROM calls WHERE NOT failed)) AS hidden
    FROM item_tasks GROUP BY run_id)
SELECT run_id, coalesce(n, 0) AS item_count, coalesce(unsuccessful, 0) AS unsuccessful_items,
       coalesce(hidden, 0) AS hidden_failures, count(response_id) AS calls,
       count(*) FILTER (failed) AS failed_calls,
       count(DISTINCT core_feature_id) FILTER (accepted) AS features_with_news,
       avg(failed::INT) AS error_rate
FROM job_runs LEFT JOIN items USING (run_id) LEFT JOIN calls USING (run_id)
GROUP BY run_id, n, unsuccessful, hidden
"""

RUN_LIMITS_REPORT = """
WITH instants AS (
    SELECT i.run_id, i.started_at AS instant, count(*) AS active
    FROM (SELECT DISTINCT run_id, started_at FROM item_tasks) i
    JOIN item_tasks t ON t.run_id = i.run_id AND t.started_at <= i.started_at AND i.started_at < t.ended_at
    GROUP BY ALL),
peaks AS (FROM instants QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY active DESC, instant) = 1),
items AS (
    SELECT run_id, count(*) FILTER (ended_at > started_at + INTERVAL 300 SECOND) AS slow,
           count(*) FILTER (ended_at IS NULL) AS unended
    FROM item_tasks GROUP BY run_id)
SELECT run_id, ended_at > started_at + INTERVAL 7200 SECOND AS run_too_long, coalesce(slow, 0) AS slow_items,
       coalesce(unended, 0) AS open_items, coalesce(active, 0) AS peak_items, instant AS peak_at,
       peak_items > 10 AS too_many_at_once
FROM job_runs LEFT JOIN items USING (run_id) LEFT JOIN peaks USING (run_id)
"""

SEARCH_USAGE_BY_MAKER = f"""
WITH {FEATURES_CTE}, {CALLS_CTE}
SELECT run_id, {MANUFACTURER_EXPR} AS maker, count(*) AS calls,
       coalesce(sum(call_usage.searches), 0)::BIGINT AS searches,
       coalesce(sum(call_usage.input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(call_usage.output_tokens), 0)::BIGINT AS output_tokens,
       count(*) FILTER (call_usage.searches > 5 OR call_usage.output_tokens > 1024) AS over_limit_calls,
       count(*) FILTER (accepted) AS accepted_calls, searches / nullif(accepted_calls, 0) AS searches_per_update
FROM calls LEFT JOIN features USING (core_feature_id) GROUP BY run_id, maker
"""

FAILURE_STREAKS = f"""
WITH {CALLS_CTE},
per_run AS (SELECT core_feature_id, run_id, count(*) AS n, bool_and(failed) AS all_failed FROM calls GROUP BY ALL),
islands AS (
    SELECT *, max(run_id) OVER (PARTITION BY core_feature_id) AS last_run,
           row_number() OVER (PARTITION BY core_feature_id ORDER BY run_id)
           - row_number() OVER (PARTITION BY core_feature_id, all_failed ORDER BY run_id) AS island
    FROM per_run)
SELECT core_feature_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failed_runs,
       sum(n)::BIGINT AS failed_calls, max(run_id) = max(last_run) AS ongoing
FROM islands WHERE all_failed GROUP BY core_feature_id, island HAVING count(*) >= 2
"""

RETRY_SUCCESS_BY_ERROR = f"""
WITH {CALLS_CTE},
first_calls AS (
    SELECT *, count(*) OVER item AS tries, count(*) FILTER (NOT failed) OVER item AS answers
    FROM calls WINDOW item AS (PARTITION BY run_id, core_feature_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, core_feature_id ORDER BY requested_at, response_id) = 1)
SELECT CASE WHEN len(regexp_extract(error_message, '^[0-9]*')) = 3 THEN error_message[:3]
            ELSE coalesce(nullif(lower(trim(regexp_replace(
                split_part(split_part(error_message, chr(10), 1), chr(13), 1), '[0-9]+', '#', 'g'))), ''), 'no message')
       END AS error_kind,
       count(*) AS failed_items, count(*) FILTER (tries > 1) AS retried_items,
       count(*) FILTER (answers > 0) AS recovered_items, recovered_items / nullif(retried_items, 0) AS recovery_rate
FROM first_calls WHERE failed GROUP BY error_kind
"""

APPROX_HOT_FEATURES = """
SELECT run_id, core_feature_id, sum(n) OVER (PARTITION BY run_id)::BIGINT AS run_calls, n AS estimated_calls
FROM (SELECT run_id, core_feature_id, count(DISTINCT response_id) AS n FROM search_responses GROUP BY ALL)
QUALIFY n * 50 > run_calls
"""
