-- uses: _feeds _reports _progress _service
, spread AS (
    SELECT key, count(DISTINCT partition_id) AS partitions, count(*) FILTER (commit_id IS NULL) AS unread
    FROM handled GROUP BY key
)
SELECT l.batch_id, count(*) AS reports, arg_min(l.created_at, l.revision) AS first_report_at,
    any_value(p.received) AS received, any_value(p.expected) AS expected, any_value(p.state) AS state,
    any_value(s.partitions) AS partitions, any_value(s.unread) AS unread
FROM report_log l JOIN progress p ON p.key = l.batch_id JOIN spread s ON s.key = l.batch_id
WHERE l.batch_id NOT IN (SELECT batch_id FROM service_reports)
GROUP BY l.batch_id
