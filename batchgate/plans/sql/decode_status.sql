-- uses: _feeds
SELECT key, topic, partition_id, log_offset, created_at, expected, result
FROM usable WHERE kind = 'status'
