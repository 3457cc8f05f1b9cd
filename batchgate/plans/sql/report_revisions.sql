-- uses: _feeds _reports
SELECT c.batch_id, c.revision, p.check_count AS prev_check_count, c.check_count,
    c.mes_result::JSON IS DISTINCT FROM p.mes_result::JSON AS mes_changed,
    list_filter([
        CASE WHEN c.spc_result::JSON IS DISTINCT FROM p.spc_result::JSON THEN 'spc_result' END,
        CASE WHEN c.ncn_result::JSON IS DISTINCT FROM p.ncn_result::JSON THEN 'ncn_result' END,
        CASE WHEN c.cpv_result::JSON IS DISTINCT FROM p.cpv_result::JSON THEN 'cpv_result' END
    ], lambda x: x IS NOT NULL) AS changed_slots
FROM report_log c JOIN report_log p ON p.batch_id = c.batch_id AND p.revision = c.revision - 1
