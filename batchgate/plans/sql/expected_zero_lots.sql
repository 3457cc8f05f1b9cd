-- uses: _feeds
, st AS (
    SELECT *, row_number() OVER (PARTITION BY key
                                 ORDER BY created_at DESC, topic DESC, partition_id DESC, log_offset DESC) AS rn,
        max(expected) OVER (PARTITION BY key) > 0 AS earlier_nonzero
    FROM usable WHERE kind = 'status'
),
rc AS (SELECT key, count(*) AS n FROM usable WHERE kind = 'result' GROUP BY key)
SELECT st.key, coalesce(rc.n, 0) AS received, st.created_at AS status_at, st.earlier_nonzero
FROM st LEFT JOIN rc ON rc.key = st.key
WHERE st.rn = 1 AND st.expected = 0
