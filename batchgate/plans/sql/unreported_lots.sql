-- uses: _feeds _reports _progress
, spelled AS (SELECT *, upper(regexp_replace(key, '^[ \t]+|[ \t]+$', '', 'g')) AS form FROM classified)
SELECT p.key, p.state, p.received, p.expected,
    (SELECT count(*) FROM spelled s WHERE s.key = p.key AND reason IS NOT NULL AND kind = 'result') AS unusable_results,
    (SELECT count(*) FROM spelled s WHERE s.key = p.key AND reason IS NOT NULL AND kind = 'status') AS unusable_statuses,
    (SELECT count(*) FROM spelled s WHERE s.key <> p.key AND s.form = upper(regexp_replace(p.key, '^[ \t]+|[ \t]+$', '', 'g'))
        AND reason IS NULL AND kind = 'result') AS misaddressed_results,
    (SELECT count(*) FROM spelled s WHERE s.key <> p.key AND s.form = upper(regexp_replace(p.key, '^[ \t]+|[ \t]+$', '', 'g'))
        AND reason IS NULL AND kind = 'status') AS misaddressed_statuses
FROM progress p WHERE p.key NOT IN (SELECT batch_id FROM report_log)
