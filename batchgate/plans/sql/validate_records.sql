-- uses: _feeds
SELECT tbl AS feed, key, topic, partition_id, log_offset, created_at, value, reason
FROM classified WHERE reason IS NOT NULL
