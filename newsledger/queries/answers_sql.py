"""DuckDB SQL equivalents of the answer audit queries."""

from newsledger.queries.shared_sql import (
    CALLS_CTE,
    FEATURES_CTE,
    IS_LATEST_PER_FEATURE,
    CURRENT_SNAPSHOT_CTE,
    WHITESPACE_SQL,
)

_NO_NEWS_MARKER_PATTERN = "[ \\t\\r\\n]*".join(
    f"[{letter}{letter.upper()}]" for letter in "nonewupdatesfound"
)

MISREAD_ANSWERS = f"""
WITH {CALLS_CTE},
stock AS (
    SELECT answer FROM calls WHERE accepted GROUP BY answer
    HAVING count(DISTINCT core_feature_id) FILTER (answer <> all_texts[-1])
           > greatest(4, count(DISTINCT core_feature_id) FILTER (answer = all_texts[-1])))
FROM (SELECT response_id, run_id, core_feature_id,
       CASE WHEN accepted AND (trim(answer, {WHITESPACE_SQL}) = '' OR answer = 'No response from search service')
                THEN 'void_text'
            WHEN accepted AND regexp_matches(answer, '{_NO_NEWS_MARKER_PATTERN}') THEN 'marker_variant'
            WHEN accepted AND regexp_matches(all_texts[-1], '{_NO_NEWS_MARKER_PATTERN}') THEN 'preamble'
            WHEN answer <> all_texts[-1] AND answer IN (FROM stock) THEN 'preamble_before_news'
            WHEN strpos(answer, 'Error:') > 1 AND NOT contains(answer, 'No new updates found') THEN 'quoted_error'
       END AS finding,
       answer AS first_text, all_texts[-1] AS last_text
FROM calls WHERE NOT failed) WHERE finding IS NOT NULL
"""

BOILERPLATE_ANSWERS = f"""
WITH {CALLS_CTE}
SELECT answer AS answer_text, count(DISTINCT core_feature_id) AS feature_count, count(*) AS answer_count,
       min(finished_at) AS first_seen_at, max(finished_at) AS last_seen_at
FROM calls WHERE accepted GROUP BY answer HAVING feature_count >= 5
"""

REPEATED_PAID_CALLS = f"""
WITH {CALLS_CTE},
first_answers AS (
    SELECT run_id, core_feature_id, response_id AS answer_id, finished_at AS answered_at FROM calls WHERE NOT failed
    QUALIFY row_number() OVER (PARTITION BY run_id, core_feature_id ORDER BY finished_at, response_id) = 1)
SELECT run_id, core_feature_id, answered_at, count(*) AS repeated_calls,
       coalesce(sum(call_usage.searches), 0)::BIGINT AS searches,
       coalesce(sum(call_usage.input_tokens), 0)::BIGINT AS input_tokens,
       coalesce(sum(call_usage.output_tokens), 0)::BIGINT AS output_tokens
FROM calls JOIN first_answers USING (run_id, core_feature_id)
WHERE requested_at > answered_at AND response_id <> answer_id GROUP BY ALL
"""

CITED_SOURCE_REPORT = f"""
WITH {CALLS_CTE},
cited AS (SELECT accepted, unnest(list_distinct([block.url FOR block IN blocks])) AS url FROM calls)
SELECT coalesce(nullif(lower(trim(regexp_extract(url, '^[A-Za-z]+://([^/?#@]*@)?([^/?#:]*)', 2))), ''), 'unknown')
           AS site,
       count(DISTINCT url) AS page_count, count(*) AS citations, count(*) FILTER (accepted) AS news_citations,
       news_citations / citations AS news_share
FROM cited GROUP BY site
"""

NEWS_PROVENANCE = f"""
WITH {FEATURES_CTE}, {CALLS_CTE}, {CURRENT_SNAPSHOT_CTE},
suppliers AS (
    SELECT core_feature_id, response_id, run_id,
           coalesce(array_to_string(list_sort(list_distinct([block.url FOR block IN blocks])), ' '), '') AS source_urls
    FROM calls JOIN present USING (core_feature_id)
    WHERE accepted AND answer = core_feature_news AND finished_at <= _commit_timestamp QUALIFY {IS_LATEST_PER_FEATURE})
SELECT p.core_feature_id, p.core_feature_news,
       CASE WHEN response_id IS NOT NULL THEN 'search' WHEN f.core_feature_id IS NOT NULL THEN 'first_load'
            ELSE 'untraced' END AS origin,
       response_id, run_id, source_urls
FROM present p LEFT JOIN suppliers s ON s.core_feature_id = p.core_feature_id
LEFT JOIN features f
       ON f.core_feature_id = p.core_feature_id AND f.core_feature_news IS NOT DISTINCT FROM p.core_feature_news
"""
