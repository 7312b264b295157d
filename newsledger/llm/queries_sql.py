"""Brute-force DuckDB versions of the corpus queries expressible in SQL, used as reference results in tests."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NEXT_20_WORDS = " || ' ' || ".join(
    f"lead(word, {offset}) OVER w" for offset in range(20)
)
_REACHED = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
lowest AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split),
windows AS (
    SELECT doc_id, place AS start, {_NEXT_20_WORDS} AS words
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT doc_id, start FROM windows WHERE words IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY words ORDER BY doc_id, start) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_REACHED}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(component_id, vec_id) AS component_id, vec_id = coalesce(component_id, vec_id) AS kept
FROM embeddings LEFT JOIN lowest ON lowest.id = vec_id
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents),
starts AS (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS start FROM split WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle FROM starts),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_REACHED}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
    coalesce(component_id, doc_id) AS component_id, doc_id = coalesce(component_id, doc_id) AS kept
FROM documents LEFT JOIN lowest ON lowest.id = doc_id
"""
