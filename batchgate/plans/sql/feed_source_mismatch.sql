-- uses: _feeds
SELECT feed, source, count(*) AS messages, count(DISTINCT key) AS lots
FROM usable WHERE kind = 'result' AND slot IS NOT NULL AND slot <> upper(feed) GROUP BY feed, source
