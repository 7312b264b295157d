"""DuckDB SQL equivalents of the refresh queries."""

from string import Formatter

from newsledger.functions.prompts import PROMPT_TEMPLATE
from newsledger.queries.shared_sql import (
    CALLS_CTE,
    FEATURES_CTE,
    IS_LATEST_PER_FEATURE,
    NEW_KEY_PLACEHOLDER,
    VALUE_COLUMNS_SQL,
    WHITESPACE_SQL,
    iso_timestamp_sql,
)

PUBLISH_WORK_LIST = f"""
WITH {FEATURES_CTE}
SELECT core_feature_id, row_number() OVER (ORDER BY core_feature_id) AS item_no,
       core_feature_id::VARCHAR AS item_param
FROM features
"""

TASK_ITEM_LOOKUP = f"""
WITH {FEATURES_CTE},
named AS (
    SELECT task_id, trim(item_param, {WHITESPACE_SQL}) AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+') THEN try_cast(bare AS BIGINT) END AS id
    FROM item_tasks)
SELECT task_id,
       CASE WHEN id IS NULL THEN 'bad_param' WHEN f.core_feature_id IS NULL THEN 'not_found' ELSE 'found' END
           AS lookup_status,
       id AS core_feature_id, {VALUE_COLUMNS_SQL}
FROM named LEFT JOIN features f ON f.core_feature_id = id
"""

_PROMPT_EXPR = " || ".join(
    f"'{literal_text}'" + (f" || coalesce({field_name}, 'None')" if field_name else "")
    for literal_text, field_name, _, _ in Formatter().parse(PROMPT_TEMPLATE)
)
RENDER_PROMPTS = f"""
WITH {FEATURES_CTE}
SELECT core_feature_id, {_PROMPT_EXPR} AS prompt
FROM (SELECT * REPLACE ({iso_timestamp_sql("news_updated", " ")} AS news_updated) FROM features)
"""

BOUNDED_FAN_OUT = """
WITH first_calls AS (
    SELECT *, CASE WHEN finished_at >= requested_at + INTERVAL 300 SECOND THEN 'timeout'
                   WHEN error_message IS NOT NULL THEN 'error' ELSE 'ok' END AS call_status
    FROM search_responses
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY requested_at, response_id) = 1)
SELECT task_id, core_feature_id, response_id, call_status,
       CASE WHEN call_status = 'error' THEN error_message END AS error_message,
       CASE WHEN call_status = 'ok' THEN coalesce(len(blocks), 0) END AS block_count
FROM first_calls
"""

EXTRACT_RESPONSE_TEXT = f"""
WITH {CALLS_CTE}
SELECT response_id, answer AS first_text, all_texts[-1] AS last_text, coalesce(len(all_texts), 0) AS text_blocks,
       coalesce(len(list_distinct([block.url FOR block IN blocks])), 0) AS source_count
FROM calls
"""

CLASSIFY_RESPONSES = f"""
WITH {CALLS_CTE}
SELECT response_id, run_id, core_feature_id,
       CASE WHEN failed THEN 'error' WHEN answer IS NULL THEN 'no_response' WHEN answer = '' THEN 'empty'
            WHEN contains(answer, 'No new updates found') THEN 'no_update'
            WHEN contains(answer, 'Error:') THEN 'error_text' ELSE 'update' END AS outcome,
       accepted
FROM calls
"""

TASK_STATUS_RECORDS = f"""
WITH {CALLS_CTE}
SELECT run_id, core_feature_id, 'processed_feature_' || core_feature_id AS status_key, true AS processed,
       accepted AS updated, {iso_timestamp_sql("finished_at", "T")} AS status_time
FROM calls
QUALIFY row_number() OVER (PARTITION BY run_id, core_feature_id ORDER BY finished_at DESC, response_id DESC) = 1
"""

RETRY_QUEUE = f"""
WITH {CALLS_CTE}
SELECT run_id, core_feature_id, count(*) AS attempts,
       last(error_message ORDER BY finished_at, response_id) AS last_error, max(finished_at) AS last_failed_at,
       CASE WHEN count(*) < 3 THEN 'retry' ELSE 'give_up' END AS next_step
FROM calls GROUP BY run_id, core_feature_id HAVING bool_and(failed)
"""

RETRY_UNTIL_SETTLED = f"""
WITH {CALLS_CTE},
tries AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, core_feature_id ORDER BY requested_at, response_id) AS k
    FROM calls QUALIFY k <= 3)
SELECT run_id, core_feature_id, CASE WHEN failed THEN 3 ELSE k END AS attempts, response_id,
       CASE WHEN failed THEN 'gave_up' ELSE 'answered' END AS final_state,
       CASE WHEN accepted THEN answer END AS new_news
FROM tries
QUALIFY row_number() OVER (
    PARTITION BY run_id, core_feature_id ORDER BY failed, CASE WHEN failed THEN -k ELSE k END) = 1
"""

REFRESH_FEATURE_NEWS = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
news AS (SELECT * FROM calls WHERE accepted QUALIFY {IS_LATEST_PER_FEATURE})
SELECT f.* REPLACE (coalesce(answer, core_feature_news) AS core_feature_news,
                    coalesce(finished_at, news_updated) AS news_updated),
       answer IS NOT NULL AS updated
FROM features f LEFT JOIN news USING (core_feature_id)
"""

DAILY_REFRESH_WORKFLOW = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
answers AS (SELECT *, TIMESTAMP '2025-03-15 02:00:00' AS run_time FROM calls QUALIFY {IS_LATEST_PER_FEATURE}),
updated AS (
    SELECT f.* REPLACE (answer AS core_feature_news, run_time AS news_updated)
    FROM features f JOIN answers USING (core_feature_id) WHERE accepted)
SELECT h.* REPLACE (coalesce(u.news_updated, effective_end_date) AS effective_end_date,
                    CASE WHEN u.news_updated IS NULL THEN is_current ELSE false END AS is_current)
FROM feature_history h LEFT JOIN updated u ON h.core_feature_id = u.core_feature_id AND h.is_current
UNION ALL
SELECT *, news_updated, NULL, true, {NEW_KEY_PLACEHOLDER} FROM updated
"""

REFRESH_ACROSS_DEADLINES = f"""
WITH RECURSIVE {FEATURES_CTE}, {CALLS_CTE},
answers AS (FROM calls QUALIFY {IS_LATEST_PER_FEATURE}),
timed AS (
    SELECT core_feature_id, answer,
           least(greatest(coalesce(epoch_us(finished_at) - epoch_us(requested_at), 0), 0), 300000000) AS took,
           coalesce(accepted AND took < 300000000, false) AS has_news
    FROM features LEFT JOIN answers USING (core_feature_id)),
turns AS (
    SELECT *, row_number() OVER w AS turn, sum(took) OVER w AS ends_after
    FROM timed, range(3) AS laps(lap) WINDOW w AS (ORDER BY lap, core_feature_id)),
runs(run, last_turn, clock) AS (
    SELECT 0::BIGINT, 0::BIGINT, 0::HUGEINT
    UNION ALL
    SELECT run + 1, max(turn), max(ends_after) FROM runs JOIN turns
        ON turn - last_turn BETWEEN 1 AND (SELECT count(*) FROM timed)
    WHERE run < 3 AND 100 * (ends_after - took - clock) <= 40 * (SELECT sum(took) FROM timed) GROUP BY run),
asked AS (
    SELECT core_feature_id, count(*) AS times_asked, max(run) AS last_run
    FROM (SELECT core_feature_id, turn, min(run) AS run FROM turns JOIN runs ON turn <= last_turn GROUP BY ALL)
    GROUP BY ALL)
SELECT f.* REPLACE (
           CASE WHEN has_news THEN answer ELSE core_feature_news END AS core_feature_news,
           CASE WHEN has_news THEN TIMESTAMP '2025-03-14 02:00:00' + to_days(last_run::INT) ELSE news_updated END
               AS news_updated),
       times_asked, last_run
FROM features f JOIN timed USING (core_feature_id) JOIN asked USING (core_feature_id)
"""

REFRESH_CHOSEN_FEATURES = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
chosen AS (
    SELECT DISTINCT TRY_CAST(bare AS BIGINT) AS core_feature_id, true AS is_chosen
    FROM (SELECT trim(item_param, {WHITESPACE_SQL}) AS bare FROM item_tasks WHERE result_state IS DISTINCT FROM 'success')
    WHERE regexp_full_match(bare, '[+-]?[0-9]+')),
answers AS (SELECT * FROM calls SEMI JOIN chosen USING (core_feature_id) QUALIFY {IS_LATEST_PER_FEATURE})
SELECT f.* REPLACE (CASE WHEN accepted THEN answer ELSE core_feature_news END AS core_feature_news,
                    CASE WHEN accepted THEN TIMESTAMP '2025-03-15 12:00:00' ELSE news_updated END AS news_updated),
       CASE WHEN accepted THEN 'updated' WHEN is_chosen THEN 'kept' ELSE 'not_chosen' END AS refresh_status
FROM features f LEFT JOIN chosen USING (core_feature_id) LEFT JOIN answers USING (core_feature_id)
"""

PUBLISH_NAMED_TABLES = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
news AS (SELECT 2 AS table_version, core_feature_id, answer FROM calls WHERE accepted QUALIFY {IS_LATEST_PER_FEATURE})
SELECT table_version, core_feature_id, coalesce(answer, core_feature_news) AS core_feature_news,
       (CASE WHEN answer IS NULL THEN 1 ELSE 3 END)::BIGINT AS feed_rows,
       (CASE WHEN answer IS NULL THEN 1 ELSE 2 END)::BIGINT AS history_rows,
       CASE WHEN answer IS NULL THEN news_updated ELSE TIMESTAMP '2025-03-15 02:00:00' END AS current_since
FROM (FROM features, range(1, 3) AS versions(table_version)) LEFT JOIN news USING (table_version, core_feature_id)
"""

RESUME_STOPPED_RUN = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
stopped AS (
    SELECT run_id FROM job_runs WHERE result_state IS DISTINCT FROM 'success'
    ORDER BY started_at DESC, run_id DESC LIMIT 1),
kept AS (
    SELECT *, 'stored' AS origin FROM calls WHERE run_id = (FROM stopped) AND NOT failed
    QUALIFY {IS_LATEST_PER_FEATURE}),
asked_again AS (
    SELECT *, 'called' AS origin FROM calls ANTI JOIN kept USING (core_feature_id)
    WHERE run_id <> (FROM stopped) QUALIFY {IS_LATEST_PER_FEATURE})
SELECT core_feature_id, (FROM stopped) AS run_id, coalesce(origin, 'unanswered') AS origin, response_id,
       coalesce(accepted, false) AS updated,
       CASE WHEN accepted THEN answer ELSE core_feature_news END AS core_feature_news
FROM features LEFT JOIN (FROM kept UNION ALL FROM asked_again) USING (core_feature_id)
WHERE EXISTS (FROM stopped)
"""

BACKFILL_SCHEDULED_RUNS = f"""
WITH {FEATURES_CTE}, {CALLS_CTE},
steps AS (
    SELECT core_feature_id, NULL::BIGINT AS run_id, core_feature_news, news_updated AS start FROM features
    UNION ALL
    SELECT core_feature_id, run_id, answer, started_at
    FROM calls JOIN job_runs USING (run_id) SEMI JOIN features USING (core_feature_id) WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY core_feature_id, run_id ORDER BY finished_at DESC, response_id DESC) = 1)
SELECT core_feature_id, row_number() OVER w AS version_no, run_id, core_feature_news,
       start AS effective_start_date, lead(start) OVER w AS effective_end_date,
       effective_end_date IS NULL AS is_current
FROM steps WINDOW w AS (PARTITION BY core_feature_id ORDER BY run_id IS NOT NULL, start, run_id)
"""
