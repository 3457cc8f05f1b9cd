-- uses: _feeds _reports
, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY key
                                     ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
        FROM tl WHERE kind = 'result'
    ) WHERE rn = 1
),
slots AS (
    SELECT 'spc' AS slot, spc_result AS r FROM latest
    UNION ALL SELECT 'ncn', ncn_result FROM latest
    UNION ALL SELECT 'cpv', cpv_result FROM latest
)
SELECT slot,
    CASE json_type(r::JSON)
        WHEN 'VARCHAR' THEN r::JSON ->> '$'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' ELSE 'number' END AS verdict,
    count(*) AS lots
FROM slots WHERE r IS NOT NULL GROUP BY ALL
