SELECT doc_id, first(doc_id) OVER preferred AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id, coalesce(length(text), 0) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
    FROM documents
)
WINDOW copies AS (PARTITION BY squeezed), preferred AS (copies ORDER BY size DESC, doc_id)
