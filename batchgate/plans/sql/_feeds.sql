-- Decoded, de-copied, non-null messages of the four feed tables.
, raw AS (
    SELECT 'status' AS feed, 'lot_status' AS tbl, * FROM lot_status
    UNION ALL SELECT 'spc', 'spc_results', * FROM spc_results
    UNION ALL SELECT 'ncn', 'ncn_results', * FROM ncn_results
    UNION ALL SELECT 'cpv', 'cpv_results', * FROM cpv_results
),
msgs AS (
    SELECT DISTINCT ON (tbl, partition_id, log_offset) *
    FROM raw WHERE key IS NOT NULL AND value IS NOT NULL
),
parsed AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
    FROM msgs
),
fields AS (
    SELECT *,
        CASE WHEN is_obj THEN json_extract(value, '$.source') END AS src_j,
        CASE WHEN is_obj THEN json_extract(value, '$.result') END AS res_j,
        CASE WHEN is_obj THEN json_extract(value, '$.count') END AS cnt_j
    FROM parsed
),
typed AS (
    SELECT *,
        CASE WHEN json_type(src_j) = 'VARCHAR' THEN src_j ->> '$' ELSE CAST(src_j AS VARCHAR) END AS src_text,
        json_type(src_j) = 'VARCHAR' AND (src_j ->> '$') IN ('SPC', 'NCN', 'CPV') AS known,
        CASE WHEN json_type(cnt_j) = 'VARCHAR' AND regexp_full_match(cnt_j ->> '$', '[+-]?[0-9]+')
             THEN TRY_CAST(cnt_j ->> '$' AS INTEGER) END AS cnt
    FROM fields
),
classified AS (
    SELECT feed, tbl, key, value, topic, partition_id, log_offset, created_at,
        CASE WHEN feed = 'status' THEN 'status' ELSE 'result' END AS kind,
        CASE WHEN feed <> 'status' THEN src_text END AS source,
        CASE WHEN feed <> 'status' AND coalesce(known, false) THEN src_text END AS slot,
        CAST(res_j AS VARCHAR) AS result,
        CASE WHEN feed = 'status' THEN cnt END AS expected,
        CASE WHEN NOT is_obj THEN 'invalid_json'
             WHEN feed <> 'status' AND src_j IS NULL THEN 'missing_source'
             WHEN feed = 'status' AND cnt IS NULL THEN 'bad_count'
             WHEN res_j IS NULL AND (feed = 'status' OR coalesce(known, false)) THEN 'missing_result'
        END AS reason
    FROM typed
),
usable AS (SELECT * FROM classified WHERE reason IS NULL)
