-- Every document with the longest, then lowest, of those whose text is the same apart from white space.
WITH texts AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY squeezed) AS group_size,
       doc_id = first_value(doc_id) OVER preferred AS kept,
       sha256(squeezed) AS text_sha256
FROM texts
WINDOW preferred AS (PARTITION BY squeezed ORDER BY n_chars DESC, doc_id)
