-- uses: _feeds _reports
SELECT key, CAST(check_count AS BIGINT) AS check_count, spc_result, ncn_result, cpv_result,
    cur_expected AS expected, mes_result
FROM (
    SELECT *, row_number() OVER (PARTITION BY key
                                 ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
    FROM tl
) WHERE rn = 1 AND cur_expected IS NOT NULL AND check_count >= 1 AND check_count = cur_expected
