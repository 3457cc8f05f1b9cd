-- uses: _feeds
SELECT feed, key, topic, partition_id, log_offset, created_at, source, result
FROM usable WHERE kind = 'result'
