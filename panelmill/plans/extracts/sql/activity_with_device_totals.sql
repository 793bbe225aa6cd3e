SELECT panelist_key, device_key, activity_date_key, count(*) OVER (PARTITION BY device_key) AS N
FROM ${activity_since_study_start} WHERE activity_type = 'all' AND panelist_key IS NOT NULL
