-- uses: _feeds _reports _published
, recomputed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY revision DESC) AS rn FROM report_log
    ) WHERE rn = 1
)
SELECT coalesce(r.batch_id, p.batch_id) AS batch_id,
    CASE WHEN r.batch_id IS NOT NULL THEN r.check_count ELSE p.check_count END AS check_count,
    CASE WHEN r.batch_id IS NOT NULL THEN r.spc_result ELSE p.spc_result END AS spc_result,
    CASE WHEN r.batch_id IS NOT NULL THEN r.ncn_result ELSE p.ncn_result END AS ncn_result,
    CASE WHEN r.batch_id IS NOT NULL THEN r.cpv_result ELSE p.cpv_result END AS cpv_result,
    CASE WHEN r.batch_id IS NOT NULL THEN r.mes_result ELSE p.mes_result END AS mes_result,
    CASE WHEN r.batch_id IS NOT NULL THEN 'recomputed' ELSE 'published' END AS origin
FROM published_latest p FULL OUTER JOIN recomputed r ON p.batch_id = r.batch_id
