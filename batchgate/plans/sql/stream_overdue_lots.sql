-- uses: _feeds _reports
, started AS (SELECT key, min(created_at) AS started_at, min(created_at) + INTERVAL 24 HOUR AS due_at FROM usable GROUP BY key)
SELECT s.key, s.started_at, s.due_at, max(t.check_count)::BIGINT AS received,
    arg_max(t.cur_expected, (t.created_at, t.topic, t.partition_id, t.log_offset)) AS expected
FROM started s JOIN tl t ON t.key = s.key AND t.created_at <= s.due_at
WHERE s.due_at < (SELECT max(created_at) FROM msgs)
    AND NOT EXISTS (FROM report_log r WHERE r.batch_id = s.key AND r.created_at <= s.due_at)
GROUP BY ALL
