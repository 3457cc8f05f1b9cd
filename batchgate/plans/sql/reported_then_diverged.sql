-- uses: _feeds _reports _progress
SELECT r.batch_id, r.reports, r.last_report_count, p.received, p.expected, p.state
FROM (
    SELECT batch_id, count(*) AS reports, arg_max(check_count, revision) AS last_report_count
    FROM report_log GROUP BY batch_id
) r JOIN progress p ON p.key = r.batch_id
WHERE p.state <> 'complete'
