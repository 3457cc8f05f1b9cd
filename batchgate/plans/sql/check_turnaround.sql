-- uses: _feeds
, s AS (SELECT key, min(created_at) AS status_at FROM usable WHERE kind = 'status' GROUP BY key),
r AS (SELECT key, slot AS check_name, min(created_at) AS first_result_at
      FROM usable WHERE kind = 'result' AND slot IS NOT NULL GROUP BY key, slot)
SELECT r.key, r.check_name, s.status_at, r.first_result_at,
    (epoch_us(r.first_result_at) - epoch_us(s.status_at)) / 1000000.0 AS seconds
FROM r JOIN s ON s.key = r.key
