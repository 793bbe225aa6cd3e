WITH last_rows AS (
    SELECT panelist_key, activity_date AS last_active, device_key
    FROM ${dated_activity} WHERE activity_date < DATE '2022-07-01'
    QUALIFY row_number() OVER (PARTITION BY panelist_key ORDER BY activity_date DESC, device_key NULLS LAST) = 1
)
SELECT p_codigo, last_active, (DATE '2022-07-01' - last_active - 1)::INT AS silent_days, device_key, device_type,
       device_installation_status
FROM panelistas LEFT JOIN last_rows USING (panelist_key) LEFT JOIN device_dm USING (device_key)
WHERE meter_status = 'running' AND (last_active IS NULL OR last_active < DATE '2022-06-24')
