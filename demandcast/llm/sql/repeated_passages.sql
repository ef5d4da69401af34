-- Each document's words, less those in a window of 20 that also starts at an earlier place.
WITH texts AS (
    SELECT DISTINCT doc_id, text,
           regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words,
           dense_rank() OVER (ORDER BY doc_id NULLS LAST, text) AS document
    FROM documents
),
places AS (
    SELECT document, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM places
),
repeats AS (
    SELECT *, len(passage) = 20
        AND row_number() OVER (PARTITION BY passage ORDER BY document, place) > 1 AS repeated
    FROM windows
),
kept AS (
    SELECT document, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (
        FROM repeats
        QUALIFY NOT bool_or(repeated) OVER (PARTITION BY document ORDER BY place ROWS 19 PRECEDING)
    )
    GROUP BY document
)
SELECT documents.doc_id, len(words) AS n_words, len(words) - ifnull(n_kept, 0) AS n_removed,
       sha256(ifnull(kept_text, '')) AS kept_sha256
FROM documents
JOIN texts ON documents.doc_id IS NOT DISTINCT FROM texts.doc_id
    AND documents.text IS NOT DISTINCT FROM texts.text
LEFT JOIN kept USING (document)
