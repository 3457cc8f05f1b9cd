-- uses: _feeds _reports
SELECT r.batch_id, f.first_at, r.created_at AS first_report_at,
    (epoch_us(r.created_at) - epoch_us(f.first_at)) / 1000000.0 AS latency_seconds
FROM report_log r JOIN (SELECT key, min(created_at) AS first_at FROM usable GROUP BY key) f ON f.key = r.batch_id
WHERE r.revision = 1
