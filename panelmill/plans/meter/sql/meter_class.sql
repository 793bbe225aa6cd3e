SELECT p_codigo, device_key, N, CASE WHEN N >= 120 THEN 1 WHEN N < 120 THEN 2 END AS meter_class
FROM ${cohort} LEFT JOIN ${primary_device} USING (p_codigo)
