SELECT panelist_code AS p_codigo, count(*) AS Days FROM daily_records WHERE record_date IS NOT NULL GROUP BY ALL
