-- uses: _feeds
, s AS (
    SELECT *, lag(expected) OVER (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset)
        AS prev_expected
    FROM usable WHERE kind = 'status'
)
SELECT key, partition_id, log_offset, created_at, prev_expected, expected,
    CASE WHEN expected > prev_expected THEN 'raised' ELSE 'lowered' END AS direction
FROM s WHERE prev_expected IS NOT NULL AND expected <> prev_expected
