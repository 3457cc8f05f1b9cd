-- uses: _feeds _reports
, firsts AS (
    SELECT batch_id, created_at AS first_report_at, topic AS t, partition_id AS p, log_offset AS o
    FROM report_log WHERE revision = 1
),
counts AS (SELECT batch_id, count(*) AS reports FROM report_log GROUP BY batch_id),
after AS (
    SELECT f.batch_id,
        count(*) FILTER (WHERE u.kind = 'result') AS results_after,
        count(*) FILTER (WHERE u.kind = 'status') AS statuses_after
    FROM firsts f JOIN usable u ON u.key = f.batch_id
        AND (u.created_at, u.topic, u.partition_id, u.log_offset) > (f.first_report_at, f.t, f.p, f.o)
    GROUP BY f.batch_id
)
SELECT f.batch_id, f.first_report_at, a.results_after, a.statuses_after, c.reports
FROM firsts f JOIN after a ON a.batch_id = f.batch_id JOIN counts c ON c.batch_id = f.batch_id
