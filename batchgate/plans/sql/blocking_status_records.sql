-- uses: _feeds
, seq AS (
    SELECT * FROM classified WHERE kind = 'status' OR reason IS NULL
),
s AS (
    SELECT *,
        count(*) FILTER (WHERE kind = 'result') OVER (
            PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS results_before,
        lead(kind) OVER (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset) AS next_kind
    FROM seq
)
SELECT key, partition_id, log_offset, created_at, reason, value
FROM s
WHERE kind = 'status' AND reason IN ('invalid_json', 'bad_count')
  AND (results_before > 0 OR next_kind = 'result')
