-- uses: _feeds _reports
SELECT * FROM report_log
