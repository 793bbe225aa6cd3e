SELECT device_key, activity_date, count(*) AS activity_rows, count(*) FILTER (activity_type = 'all') AS all_rows,
       max(load_date) AS last_load_date
FROM ${dated_activity} WHERE device_key IS NOT NULL GROUP BY ALL
