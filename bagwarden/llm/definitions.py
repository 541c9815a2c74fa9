"""DuckDB SQL reference implementations of selected corpus queries. Used as test oracles; not designed to scale."""

JACCARD_CLUSTERS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest(list_transform(range(1, greatest(len(w) - 1, 2)), lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2])))
               AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reach AS (SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""
