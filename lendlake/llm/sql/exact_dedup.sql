WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
), grouped AS (
    SELECT doc_id, normalised, count(*) OVER (PARTITION BY normalised) AS group_size,
           first(doc_id) OVER (PARTITION BY normalised ORDER BY code_points DESC, doc_id) AS keep_id
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM grouped
