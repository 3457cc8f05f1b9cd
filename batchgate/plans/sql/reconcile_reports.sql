-- uses: _feeds _reports _published
, recomputed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY revision DESC) AS rn FROM report_log
    ) WHERE rn = 1
)
SELECT coalesce(p.batch_id, r.batch_id) AS batch_id,
    CASE WHEN r.batch_id IS NULL THEN 'only_published'
         WHEN p.batch_id IS NULL THEN 'only_recomputed'
         WHEN p.check_count IS NOT DISTINCT FROM r.check_count
              AND p.spc_result::JSON IS NOT DISTINCT FROM r.spc_result::JSON
              AND p.ncn_result::JSON IS NOT DISTINCT FROM r.ncn_result::JSON
              AND p.cpv_result::JSON IS NOT DISTINCT FROM r.cpv_result::JSON
              AND p.mes_result::JSON IS NOT DISTINCT FROM r.mes_result::JSON THEN 'match'
         ELSE 'mismatch' END AS status,
    p.check_count AS published_check_count, r.check_count AS recomputed_check_count
FROM published_latest p FULL OUTER JOIN recomputed r ON p.batch_id = r.batch_id
