-- The columns of license_report that depend on the family phrases alone.
WITH phrases(label, words) AS (
    VALUES ('cc-by', ['cc', 'by']),
           ('gpl', ['general', 'public', 'license']),
           ('reserved', ['all', 'rights', 'reserved'])
),
split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM split
),
ahead AS (
    SELECT doc_id, start,
           list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS words
    FROM placed
),
found AS (
    SELECT doc_id, start, label
    FROM ahead JOIN phrases ON ahead.words[:len(phrases.words)] = phrases.words
)
SELECT doc_id,
       len(words) AS n_words,
       count(start) AS n_base,
       min(start) AS first_word,
       max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id)
GROUP BY doc_id, len(words)
