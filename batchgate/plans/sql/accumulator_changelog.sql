-- uses: _feeds _reports
SELECT key, topic, partition_id, log_offset, created_at, CAST(check_count AS BIGINT) AS check_count,
    spc_result, ncn_result, cpv_result
FROM tl WHERE kind = 'result'
