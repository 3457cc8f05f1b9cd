-- uses: _feeds
SELECT tbl AS feed, reason, count(*) AS messages, count(DISTINCT key) AS lots,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM classified WHERE reason IS NOT NULL GROUP BY tbl, reason
