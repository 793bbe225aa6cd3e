SELECT DISTINCT panelist_code, meter_status FROM daily_records LEFT JOIN panelistas ON p_codigo = panelist_code
