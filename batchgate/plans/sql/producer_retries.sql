-- uses: _feeds
SELECT tbl AS feed, key, value, count(*) AS messages, min(created_at) AS first_at, max(created_at) AS last_at
FROM msgs GROUP BY tbl, key, value HAVING count(*) >= 2
