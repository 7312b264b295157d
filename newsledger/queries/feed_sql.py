"""DuckDB SQL equivalents of the change feed queries."""

from newsledger.queries.shared_sql import (
    CHANGES_CTE,
    EVENTS_CTE,
    EXPORTS_CTE,
    FEATURE_COLUMNS_SQL,
    CURRENT_SNAPSHOT_CTE,
    WHITESPACE_SQL,
)
from newsledger.schemas import VALUE_COLUMNS

SNAPSHOT_LATEST = f"WITH {CURRENT_SNAPSHOT_CTE} SELECT {FEATURE_COLUMNS_SQL}, _commit_version AS last_version FROM present"

SNAPSHOT_AS_OF = f"""
WITH {EVENTS_CTE}
SELECT {FEATURE_COLUMNS_SQL}, _commit_version AS last_version FROM feed_events
WHERE _commit_version <= (SELECT max(commit_version) FROM table_commits WHERE committed_at < '2025-03-11')
QUALIFY row_number() OVER (PARTITION BY core_feature_id ORDER BY _commit_version DESC) = 1 AND _change_type <> 'delete'
"""

CHANGE_FEED_RANGE = """
SELECT DISTINCT * FROM feature_changes
WHERE _commit_version >= (SELECT min(commit_version) FROM table_commits WHERE committed_at >= '2025-03-04')
  AND _commit_version <= (SELECT max(commit_version) FROM table_commits WHERE committed_at < '2025-03-11')
"""

COMMIT_HISTORY = f"""
WITH {CHANGES_CTE}
SELECT commit_version, committed_at, operation, row_number() OVER (ORDER BY commit_version DESC) AS recency,
       count(*) FILTER (_change_type = 'insert') AS inserted,
       count(*) FILTER (_change_type = 'update_postimage') AS updated,
       count(*) FILTER (_change_type = 'delete') AS deleted
FROM table_commits LEFT JOIN changes ON _commit_version = commit_version
GROUP BY commit_version, committed_at, operation ORDER BY recency
"""

TABLE_DETAIL = f"""
WITH {CHANGES_CTE}, {CURRENT_SNAPSHOT_CTE},
newest AS (SELECT * FROM table_commits ORDER BY commit_version DESC LIMIT 1)
SELECT (SELECT commit_version FROM newest) AS latest_version, (SELECT committed_at FROM newest) AS last_modified,
       count(*) AS row_count, min(core_feature_id) AS min_id, max(core_feature_id) AS max_id,
       min(news_updated) AS oldest_news, max(news_updated) AS newest_news,
       (SELECT count(*) FROM changes) AS change_rows
FROM present
"""

CHANGE_PREVIEW = f"""
WITH {CHANGES_CTE}
SELECT row_number() OVER (ORDER BY _commit_version, core_feature_id, _change_type) AS preview_no, *,
       count(*) OVER () AS total_changes
FROM changes QUALIFY preview_no <= 10
"""

CHANGE_SEQUENCE = f"""
WITH {CHANGES_CTE}
SELECT core_feature_id,
       row_number() OVER (PARTITION BY core_feature_id
                          ORDER BY _commit_timestamp, _commit_version, _change_type <> 'insert') AS change_no,
       _change_type, _commit_version, _commit_timestamp, core_feature_news
FROM changes WHERE _change_type IN ('insert', 'update_postimage')
"""

PENDING_CHANGES = f"""
WITH {EVENTS_CTE},
mark AS (
    SELECT coalesce(max(commit_version), -1) FROM table_commits
    WHERE committed_at <= (SELECT max(ended_at) FROM job_runs WHERE result_state = 'success'))
SELECT core_feature_id, (FROM mark) AS processed_version, count(*) AS pending_events,
       min(_commit_version) AS first_version, max(_commit_version) AS last_version,
       arg_max(_change_type, _commit_version) AS last_change_type
FROM feed_events
WHERE _commit_version > (FROM mark) AND _commit_version <= (SELECT max(commit_version) FROM table_commits)
GROUP BY core_feature_id
"""

SNAPSHOT_DIFF = f"""
WITH {EXPORTS_CTE},
earlier AS (SELECT * REPLACE (dump_no + 1 AS dump_no) FROM kept),
differing AS (
    SELECT core_feature_id, dump_no FROM kept k JOIN earlier e USING (core_feature_id, dump_no)
    WHERE k.image <> e.image),
changes AS (
    SELECT *, 'insert' AS _change_type FROM kept ANTI JOIN earlier USING (core_feature_id, dump_no)
    UNION ALL SELECT *, 'delete' FROM earlier ANTI JOIN kept USING (core_feature_id, dump_no)
    UNION ALL SELECT *, 'update_preimage' FROM earlier SEMI JOIN differing USING (core_feature_id, dump_no)
    UNION ALL SELECT *, 'update_postimage' FROM kept SEMI JOIN differing USING (core_feature_id, dump_no))
SELECT {FEATURE_COLUMNS_SQL}, _change_type, dump_no AS _commit_version, dumps.exported_at AS _commit_timestamp
FROM changes JOIN dumps USING (dump_no)
"""

SIGNIFICANT_UPDATES = f"""
WITH {CHANGES_CTE},
folded AS (
    SELECT *, translate(core_feature_news, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || {WHITESPACE_SQL},
                        'abcdefghijklmnopqrstuvwxyz') AS wording
    FROM changes)
SELECT core_feature_id, _commit_version, post._commit_timestamp, post.car_name, post.core_feature,
       pre.core_feature_news AS old_news, post.core_feature_news AS new_news
FROM (FROM folded WHERE _change_type = 'update_postimage') post
LEFT JOIN (FROM folded WHERE _change_type = 'update_preimage') pre USING (core_feature_id, _commit_version)
WHERE pre.wording IS DISTINCT FROM post.wording
"""

_COLUMN_CHANGES_SQL = "UNION ALL".join(f"""
SELECT core_feature_id, _commit_version, post._commit_timestamp, '{name}' AS column_name,
       pre.{name} AS old_value, post.{name} AS new_value
FROM pre JOIN post USING (core_feature_id, _commit_version) WHERE pre.{name} IS DISTINCT FROM post.{name}
""" for name in VALUE_COLUMNS)
COLUMN_CHANGE_AUDIT = f"""
WITH {CHANGES_CTE},
as_text AS (SELECT * REPLACE (strftime(news_updated, '%Y-%m-%d %H:%M:%S.%f') AS news_updated) FROM changes),
pre AS (FROM as_text WHERE _change_type = 'update_preimage'),
post AS (FROM as_text WHERE _change_type = 'update_postimage')
{_COLUMN_CHANGES_SQL}"""

MISDATED_UPDATES = f"""
WITH {CHANGES_CTE},
updates AS (
    SELECT post.*, pre.news_updated AS old_time, post.news_updated AS new_time
    FROM (FROM changes WHERE _change_type = 'update_postimage') post
    LEFT JOIN (FROM changes WHERE _change_type = 'update_preimage') pre USING (core_feature_id, _commit_version))
SELECT core_feature_id, _commit_version, _commit_timestamp,
       CASE WHEN new_time > _commit_timestamp + INTERVAL 300 SECOND AND new_time IS DISTINCT FROM old_time
                THEN 'ahead_of_commit'
            WHEN new_time < old_time THEN 'backwards' END AS finding,
       old_time, new_time
FROM updates WHERE finding IS NOT NULL
"""

RECYCLED_NEWS = f"""
WITH {EVENTS_CTE},
seen AS (
    SELECT *, lag(core_feature_news) OVER (PARTITION BY core_feature_id ORDER BY _commit_version) AS news_before,
           max(_commit_version) OVER w AS last_seen_version, count(*) OVER w AS times_seen
    FROM feed_events WHERE _change_type <> 'delete'
    WINDOW w AS (PARTITION BY core_feature_id, core_feature_news ORDER BY _commit_version
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT core_feature_id, _commit_version, core_feature_news, last_seen_version, times_seen FROM seen
WHERE _change_type = 'update_postimage' AND core_feature_news IS NOT NULL AND times_seen > 0
  AND core_feature_news IS DISTINCT FROM news_before
"""

FEATURE_IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT DISTINCT core_feature_id AS id, lower(trim(car_manufacturer, ' ')) AS maker,
           lower(trim(car_model, ' ')) AS model, lower(trim(core_feature, ' ')) AS feature
    FROM feature_changes WHERE maker <> '' AND model <> '' AND feature <> ''),
links AS (SELECT DISTINCT a.id, b.id AS other FROM named a JOIN named b USING (maker, model, feature)),
reach AS (
    SELECT DISTINCT core_feature_id, core_feature_id AS id FROM feature_changes
    UNION SELECT core_feature_id, other FROM reach JOIN links USING (id))
SELECT core_feature_id, min(id) AS group_id, count(*) AS group_size FROM reach GROUP BY core_feature_id
"""
