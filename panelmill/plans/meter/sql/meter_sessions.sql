WITH timed AS (
    SELECT panelist_key, device_key,
           activity_date + try_strptime(lpad(activity_time_key::VARCHAR, 6, '0'), '%H%M%S')::TIME AS happened
    FROM ${dated_activity} WHERE panelist_key IS NOT NULL AND activity_time_key BETWEEN 0 AND 235959
), marked AS (
    SELECT *, happened > lag(happened) OVER (PARTITION BY panelist_key ORDER BY happened) + INTERVAL 30 MINUTE AS starts
    FROM timed WHERE happened IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY panelist_key ORDER BY happened) AS session FROM marked
)
SELECT panelist_key, min(happened) AS session_start, max(happened) AS session_end, count(*) AS activity_rows,
       count(DISTINCT device_key) AS devices
FROM numbered GROUP BY panelist_key, session
