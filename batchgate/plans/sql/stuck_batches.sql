-- uses: _feeds _reports _progress
SELECT key, received, expected, last_at FROM progress
WHERE state = 'overshot' AND key NOT IN (SELECT batch_id FROM report_log)
