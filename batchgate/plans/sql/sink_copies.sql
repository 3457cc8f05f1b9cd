WITH alltables AS (
    SELECT 'lot_status' AS feed, partition_id, log_offset FROM lot_status
    UNION ALL SELECT 'spc_results', partition_id, log_offset FROM spc_results
    UNION ALL SELECT 'ncn_results', partition_id, log_offset FROM ncn_results
    UNION ALL SELECT 'cpv_results', partition_id, log_offset FROM cpv_results
    UNION ALL SELECT 'lot_reports', partition_id, log_offset FROM lot_reports
),
per_msg AS (SELECT feed, partition_id, log_offset, count(*) AS n FROM alltables GROUP BY ALL)
SELECT feed, sum(n)::BIGINT AS row_count, count(*) AS messages, count(*) FILTER (WHERE n > 1) AS copied_messages,
    (sum(n) - count(*))::BIGINT AS extra_rows
FROM per_msg GROUP BY feed
