-- uses: _feeds
, sent AS (
    SELECT u.*, coalesce(u.created_at - lag(u.created_at) OVER (
        PARTITION BY u.tbl, u.key, m.value ORDER BY u.created_at, u.topic, u.partition_id, u.log_offset)
        <= INTERVAL 10 MINUTE, false) AS retry
    FROM usable u JOIN msgs m USING (tbl, partition_id, log_offset)
),
counted AS (
    SELECT key, retry, kind,
        count(*) FILTER (kind = 'result') OVER w AS n,
        last_value(CASE WHEN kind = 'status' THEN expected END IGNORE NULLS) OVER w AS asked
    FROM sent
    WINDOW w AS (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
fresh AS (
    SELECT key, kind,
        count(*) FILTER (kind = 'result') OVER w AS n,
        last_value(CASE WHEN kind = 'status' THEN expected END IGNORE NULLS) OVER w AS asked
    FROM sent WHERE NOT retry
    WINDOW w AS (PARTITION BY key ORDER BY created_at, topic, partition_id, log_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
without AS (
    SELECT key, count(*) FILTER (n >= 1 AND n = asked) AS reports, count(*) FILTER (kind = 'result') AS received
    FROM fresh GROUP BY key
)
SELECT c.key AS batch_id, count(*) FILTER (c.retry) AS retries, count(*) FILTER (c.n >= 1 AND c.n = c.asked) AS reports,
    any_value(w.reports) AS reports_without_retries, count(*) FILTER (c.kind = 'result') AS received,
    any_value(w.received) AS received_without_retries
FROM counted c JOIN without w USING (key) GROUP BY c.key HAVING count(*) FILTER (c.retry) > 0
