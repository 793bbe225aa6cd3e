SELECT p_codigo, p_pais, record_date, load_date
FROM daily_records JOIN ${cohort} ON panelist_code = p_codigo WHERE record_date IS NOT NULL
