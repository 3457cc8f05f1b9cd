-- uses: _feeds
, everything AS (SELECT DISTINCT ON (tbl, partition_id, log_offset) * FROM raw),
bad AS (SELECT tbl, partition_id, log_offset FROM classified WHERE reason IS NOT NULL)
SELECT e.tbl AS feed, date_trunc('hour', timezone('UTC', e.created_at)) AS hour_start,
    count(*) AS messages,
    count(*) FILTER (WHERE e.key IS NULL) AS null_key,
    count(*) FILTER (WHERE e.value IS NULL) AS null_value,
    count(b.tbl) AS invalid
FROM everything e LEFT JOIN bad b USING (tbl, partition_id, log_offset)
GROUP BY ALL
