-- uses: _feeds _reports
, revs AS (SELECT batch_id, count(*) AS revision FROM report_log GROUP BY batch_id)
SELECT key, CAST(check_count AS BIGINT) AS check_count, spc_result, ncn_result, cpv_result,
    cur_expected AS expected, mes_result, CAST(coalesce(revs.revision, 0) AS INTEGER) AS revision,
    created_at AS last_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY key
                                 ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
    FROM tl
) t LEFT JOIN revs ON revs.batch_id = t.key
WHERE rn = 1
