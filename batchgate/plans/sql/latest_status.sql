-- uses: _feeds
SELECT key, expected, result, created_at, partition_id, log_offset, statuses
FROM (
    SELECT *, count(*) OVER (PARTITION BY key) AS statuses,
        row_number() OVER (PARTITION BY key
                           ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
    FROM usable WHERE kind = 'status'
) WHERE rn = 1
