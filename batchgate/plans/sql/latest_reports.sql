-- uses: _feeds _reports
SELECT batch_id, revision, topic, partition_id, log_offset, created_at, check_count, spc_result, ncn_result,
    cpv_result, mes_result, event, reports
FROM (
    SELECT *, count(*) OVER (PARTITION BY batch_id) AS reports,
        row_number() OVER (PARTITION BY batch_id ORDER BY revision DESC) AS rn
    FROM report_log
) WHERE rn = 1
