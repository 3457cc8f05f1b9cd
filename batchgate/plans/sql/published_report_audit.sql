-- uses: _published
SELECT batch_id, count(*) AS messages,
    count(*) FILTER (WHERE NOT parsed) AS unreadable,
    count(DISTINCT value) FILTER (WHERE parsed) AS distinct_values,
    count(*) FILTER (WHERE parsed) - count(DISTINCT value) FILTER (WHERE parsed) AS redelivered,
    count(*) FILTER (WHERE parsed AND payload_batch_id IS DISTINCT FROM batch_id) AS key_mismatch,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM published GROUP BY batch_id
