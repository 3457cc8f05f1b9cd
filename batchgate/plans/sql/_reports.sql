-- The per-lot state after every usable message, and the report log.
, tl AS (
    SELECT *,
        sum(CASE WHEN kind = 'result' THEN 1 ELSE 0 END) OVER w AS check_count,
        last_value(CASE WHEN slot = 'SPC' THEN result END IGNORE NULLS) OVER w AS spc_result,
        last_value(CASE WHEN slot = 'NCN' THEN result END IGNORE NULLS) OVER w AS ncn_result,
        last_value(CASE WHEN slot = 'CPV' THEN result END IGNORE NULLS) OVER w AS cpv_result,
        last_value(CASE WHEN kind = 'status' THEN expected END IGNORE NULLS) OVER w AS cur_expected,
        last_value(CASE WHEN kind = 'status' THEN result END IGNORE NULLS) OVER w AS mes_result
    FROM usable
    WINDOW w AS (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
report_log AS (
    SELECT key AS batch_id,
        CAST(row_number() OVER (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset) AS INTEGER)
            AS revision,
        topic, partition_id, log_offset, created_at, CAST(check_count AS BIGINT) AS check_count,
        spc_result, ncn_result, cpv_result, mes_result, 'completed' AS event
    FROM tl
    WHERE cur_expected IS NOT NULL AND check_count >= 1 AND check_count = cur_expected
)
