-- Decoded, de-copied messages of the report topic.
, rmsgs AS (
    SELECT DISTINCT ON (partition_id, log_offset) *
    FROM lot_reports WHERE key IS NOT NULL AND value IS NOT NULL
),
rparsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS parsed
    FROM rmsgs
),
published AS (
    SELECT key AS batch_id, topic, partition_id, log_offset, created_at, value, parsed,
        CASE WHEN parsed AND json_type(json_extract(value, '$.batch_id')) = 'VARCHAR'
             THEN json_extract(value, '$.batch_id') ->> '$' END AS payload_batch_id,
        CASE WHEN parsed AND json_type(json_extract(value, '$.checkCount')) = 'VARCHAR'
                  AND regexp_full_match(json_extract(value, '$.checkCount') ->> '$', '[+-]?[0-9]+')
             THEN TRY_CAST(json_extract(value, '$.checkCount') ->> '$' AS BIGINT) END AS check_count,
        CASE WHEN parsed THEN CAST(json_extract(value, '$.spcResult') AS VARCHAR) END AS spc_result,
        CASE WHEN parsed THEN CAST(json_extract(value, '$.ncnResult') AS VARCHAR) END AS ncn_result,
        CASE WHEN parsed THEN CAST(json_extract(value, '$.cpvResult') AS VARCHAR) END AS cpv_result,
        CASE WHEN parsed THEN CAST(json_extract(value, '$.mesResult') AS VARCHAR) END AS mes_result,
        CASE WHEN parsed AND json_type(json_extract(value, '$.event')) = 'VARCHAR'
             THEN json_extract(value, '$.event') ->> '$' END AS event
    FROM rparsed
),
published_latest AS (
    SELECT batch_id, check_count, spc_result, ncn_result, cpv_result, mes_result, created_at, deliveries
    FROM (
        SELECT *, count(*) OVER (PARTITION BY batch_id) AS deliveries,
            row_number() OVER (PARTITION BY batch_id
                               ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn
        FROM published WHERE parsed
    ) WHERE rn = 1
)
