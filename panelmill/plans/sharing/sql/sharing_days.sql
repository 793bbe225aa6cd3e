SELECT DISTINCT panelist_code, record_date FROM daily_records WHERE record_date IS NOT NULL
