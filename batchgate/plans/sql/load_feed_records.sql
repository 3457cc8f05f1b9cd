-- uses: _feeds
SELECT feed, key, value, topic, partition_id, log_offset, created_at,
    row_number() OVER (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset) AS seq
FROM msgs
