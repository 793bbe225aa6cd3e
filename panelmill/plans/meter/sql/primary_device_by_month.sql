WITH main AS (
    SELECT panelist_key, date_trunc('month', activity_date)::DATE AS month_start, device_key, count(*) AS activity_rows
    FROM ${dated_activity} JOIN ${smartphones} USING (device_key)
    WHERE panelist_key IS NOT NULL AND activity_type = 'all'
    GROUP BY panelist_key, month_start, device_key
    QUALIFY row_number() OVER (PARTITION BY panelist_key, month_start ORDER BY count(*) DESC, device_key) = 1
)
SELECT *, lag(device_key) OVER (PARTITION BY panelist_key ORDER BY month_start) AS previous_device_key,
       coalesce(previous_device_key <> device_key, false) AS switched
FROM main
