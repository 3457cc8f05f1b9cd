-- uses: _feeds _service
SELECT * FROM service_reports
