SELECT record_date, p_pais, count(*) AS records, count(DISTINCT p_codigo) AS members,
       count(*) FILTER (load_date > record_date + 1) AS late_records
FROM ${cohort_records} GROUP BY ALL
