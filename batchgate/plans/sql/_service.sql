-- What the running service had handled at each commit, and the reports it published then.
, marks AS (
    SELECT commit_id, partition_id, committed_at, u.tbl, u.upto FROM service_commits,
        LATERAL (VALUES ('lot_status', status_offset), ('spc_results', spc_offset), ('ncn_results', ncn_offset),
                        ('cpv_results', cpv_offset)) u(tbl, upto)
    WHERE u.upto IS NOT NULL
),
highest AS (
    SELECT *, max(upto) OVER (PARTITION BY tbl, partition_id ORDER BY committed_at, commit_id) AS top FROM marks
),
covering AS (
    SELECT tbl, partition_id, top, min(struct_pack(at := committed_at, id := commit_id)) AS c
    FROM highest GROUP BY tbl, partition_id, top
),
handled AS (
    SELECT u.*, v.c.id AS commit_id, v.c.at AS committed_at
    FROM usable u ASOF LEFT JOIN covering v
        ON u.tbl = v.tbl AND u.partition_id = v.partition_id AND u.log_offset <= v.top
),
service_state AS (
    SELECT *,
        sum(CASE WHEN kind = 'result' THEN 1 ELSE 0 END) OVER w AS check_count,
        last_value(CASE WHEN slot = 'SPC' THEN result END IGNORE NULLS) OVER w AS spc_result,
        last_value(CASE WHEN slot = 'NCN' THEN result END IGNORE NULLS) OVER w AS ncn_result,
        last_value(CASE WHEN slot = 'CPV' THEN result END IGNORE NULLS) OVER w AS cpv_result,
        last_value(CASE WHEN kind = 'status' THEN expected END IGNORE NULLS) OVER w AS asked,
        last_value(CASE WHEN kind = 'status' THEN result END IGNORE NULLS) OVER w AS mes_result,
        row_number() OVER (PARTITION BY partition_id, key, commit_id ORDER BY topic DESC, log_offset DESC) AS from_end
    FROM handled WHERE commit_id IS NOT NULL
    WINDOW w AS (PARTITION BY partition_id, key ORDER BY committed_at, commit_id, topic, log_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
service_reports AS (
    SELECT commit_id, partition_id, committed_at, key AS batch_id, CAST(check_count AS BIGINT) AS check_count,
        spc_result, ncn_result, cpv_result, mes_result, 'completed' AS event
    FROM service_state WHERE from_end = 1 AND check_count >= 1 AND check_count = asked
)
