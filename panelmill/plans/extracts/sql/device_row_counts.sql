SELECT device_key, activity_type, count(*) AS N FROM behav_activity_ft GROUP BY ALL
