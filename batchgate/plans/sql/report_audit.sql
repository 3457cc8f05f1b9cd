-- uses: _feeds _reports
SELECT batch_id, count(*) AS reports,
    min(created_at) FILTER (WHERE revision = 1) AS first_at,
    arg_max(created_at, revision) AS last_at,
    arg_max(check_count, revision) AS last_check_count
FROM report_log GROUP BY batch_id
