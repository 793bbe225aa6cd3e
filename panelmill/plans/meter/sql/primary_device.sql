SELECT * FROM (
    SELECT p_codigo, device_key, count(*) OVER (PARTITION BY device_key) AS N
    FROM ${metered_activity_extract} WHERE device_type = 'smartphone'
)
QUALIFY row_number() OVER (PARTITION BY p_codigo ORDER BY N DESC, device_key) = 1
