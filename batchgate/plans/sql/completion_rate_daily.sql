-- uses: _feeds _reports
, firsts AS (
    SELECT key, CAST(timezone('UTC', min(created_at)) AS DATE) AS status_day
    FROM usable WHERE kind = 'status' GROUP BY key
)
SELECT status_day, count(*) AS lots,
    count(*) FILTER (WHERE key IN (SELECT batch_id FROM report_log)) AS reported,
    count(*) FILTER (WHERE key IN (SELECT batch_id FROM report_log)) / count(*) AS rate
FROM firsts GROUP BY status_day
