-- uses: _feeds _reports
SELECT key, CAST(check_count AS BIGINT) AS check_count, spc_result, ncn_result, cpv_result, created_at AS last_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY key
                                 ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
    FROM tl WHERE kind = 'result'
) WHERE rn = 1
