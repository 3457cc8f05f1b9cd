WITH alltables AS (
    SELECT 'lot_status' AS feed, * FROM lot_status
    UNION ALL SELECT 'spc_results', * FROM spc_results
    UNION ALL SELECT 'ncn_results', * FROM ncn_results
    UNION ALL SELECT 'cpv_results', * FROM cpv_results
    UNION ALL SELECT 'lot_reports', * FROM lot_reports
),
m AS (SELECT DISTINCT ON (feed, partition_id, log_offset) * FROM alltables),
s AS (
    SELECT *, max(created_at) OVER (PARTITION BY feed, partition_id ORDER BY log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM m
)
SELECT feed, partition_id, log_offset, key, created_at,
    (epoch_ms(before) - epoch_ms(created_at))::BIGINT AS behind_ms
FROM s WHERE created_at < before
