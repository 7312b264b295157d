"""DuckDB SQL equivalents of the loading and correction queries."""

from newsledger.queries.shared_sql import (
    FEATURE_COLUMNS_SQL,
    FEATURES_CTE,
    ROW_IMAGE_EXPR,
    NEWEST_FIRST,
    CURRENT_SNAPSHOT_CTE,
    WHITESPACE_SQL,
)

UPSERT_EXPORTS = f"""
WITH {FEATURES_CTE},
candidates AS (
    SELECT {FEATURE_COLUMNS_SQL} FROM feature_exports WHERE core_feature_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY core_feature_id ORDER BY {NEWEST_FIRST}) = 1),
taken AS (
    SELECT c.*, CASE WHEN f.core_feature_id IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action
    FROM candidates c LEFT JOIN features f ON c.core_feature_id = f.core_feature_id
    WHERE f.core_feature_id IS NULL
       OR (c.news_updated IS NOT NULL AND (f.news_updated IS NULL OR f.news_updated < c.news_updated)))
SELECT * FROM taken
UNION ALL SELECT *, 'kept' FROM features ANTI JOIN taken USING (core_feature_id)
"""

RESTORE_TABLE_VERSION = f"""
WITH {CURRENT_SNAPSHOT_CTE},
last_then AS (
    SELECT * FROM feed_events
    WHERE _commit_version <= (SELECT max(commit_version) FROM table_commits WHERE committed_at < '2025-03-08')
    QUALIFY row_number() OVER (PARTITION BY core_feature_id ORDER BY _commit_version DESC) = 1),
wanted AS (SELECT {FEATURE_COLUMNS_SQL}, {ROW_IMAGE_EXPR} AS image FROM last_then WHERE _change_type <> 'delete'),
held AS (SELECT {FEATURE_COLUMNS_SQL}, {ROW_IMAGE_EXPR} AS image FROM present),
differing AS (SELECT core_feature_id FROM wanted w JOIN held h USING (core_feature_id) WHERE w.image <> h.image)
SELECT {FEATURE_COLUMNS_SQL}, 'insert' AS _change_type FROM wanted ANTI JOIN held USING (core_feature_id)
UNION ALL SELECT {FEATURE_COLUMNS_SQL}, 'delete' FROM held ANTI JOIN wanted USING (core_feature_id)
UNION ALL SELECT {FEATURE_COLUMNS_SQL}, 'update_preimage' FROM held SEMI JOIN differing USING (core_feature_id)
UNION ALL SELECT {FEATURE_COLUMNS_SQL}, 'update_postimage' FROM wanted SEMI JOIN differing USING (core_feature_id)
"""

REVERT_PLACEHOLDER_NEWS = f"""
WITH {CURRENT_SNAPSHOT_CTE},
real_news AS (
    SELECT * FROM feed_events
    WHERE _change_type <> 'delete' AND trim(core_feature_news, {WHITESPACE_SQL}) <> ''
      AND core_feature_news <> 'No response from search service'
    QUALIFY row_number() OVER (PARTITION BY core_feature_id ORDER BY _commit_version DESC) = 1)
SELECT core_feature_id, p._commit_version AS void_version, r._commit_version AS restored_version,
       r.core_feature_news AS restored_news, r.news_updated AS restored_news_updated
FROM present p LEFT JOIN real_news r USING (core_feature_id)
WHERE r._commit_version IS DISTINCT FROM p._commit_version
"""
