-- uses: _feeds
, told AS (
    SELECT key, slot, topic, partition_id, log_offset, created_at,
        CASE json_type(result::JSON)
            WHEN 'VARCHAR' THEN result::JSON ->> '$'
            WHEN 'OBJECT' THEN CASE WHEN json_type(result::JSON, '$.verdict') = 'VARCHAR' THEN result::JSON ->> '$.verdict' END
        END AS verdict
    FROM usable WHERE kind = 'result' AND slot IS NOT NULL
),
turns AS (
    SELECT *, lag(verdict) OVER (PARTITION BY key, slot ORDER BY created_at, topic, partition_id, log_offset) AS before
    FROM told WHERE verdict IS NOT NULL
)
SELECT slot AS check_name, CAST(created_at AS DATE) AS flip_day, count(*) AS flips,
    count(*) FILTER (before = 'FAIL' AND verdict = 'PASS') AS fail_to_pass,
    count(*) FILTER (before = 'PASS' AND verdict = 'FAIL') AS pass_to_fail,
    count(DISTINCT key) AS lots
FROM turns WHERE before <> verdict GROUP BY ALL
