SELECT panelist_key, device_key, count(*) AS N
FROM ${activity_since_study_start} WHERE activity_type = 'all' AND panelist_key IS NOT NULL AND device_key IS NOT NULL
GROUP BY panelist_key, device_key
QUALIFY row_number() OVER (PARTITION BY panelist_key ORDER BY count(*) DESC, device_key) = 1
