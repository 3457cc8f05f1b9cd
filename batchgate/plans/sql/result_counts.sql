-- uses: _feeds
SELECT key, count(*) AS check_count FROM usable WHERE kind = 'result' GROUP BY key
