-- Received against expected per lot, and each lot's last usable message time.
, progress AS (
    SELECT key, CAST(check_count AS BIGINT) AS received, cur_expected AS expected, created_at AS last_at,
        CASE WHEN cur_expected IS NULL THEN 'no_status'
             WHEN check_count = 0 THEN 'no_results'
             WHEN check_count = cur_expected THEN 'complete'
             WHEN check_count < cur_expected THEN 'pending'
             ELSE 'overshot' END AS state
    FROM (
        SELECT *, row_number() OVER (PARTITION BY key
                                     ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
        FROM tl
    ) WHERE rn = 1
)
