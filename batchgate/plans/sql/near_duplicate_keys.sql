-- uses: _feeds
, n AS (SELECT upper(regexp_replace(key, '^[ \t]+|[ \t]+$', '', 'g')) AS normalized, key FROM msgs)
SELECT normalized, list_sort(list(DISTINCT key)) AS variants, count(*) AS messages
FROM n GROUP BY normalized HAVING count(DISTINCT key) >= 2
