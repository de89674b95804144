WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT here, there
    FROM (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = here
    JOIN sizes b ON b.doc_id = there
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
