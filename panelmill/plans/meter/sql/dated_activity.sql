-- The activity rows whose date key is a real date.
SELECT *, try_strptime(activity_date_key::VARCHAR, '%Y%m%d')::DATE AS activity_date
FROM behav_activity_ft WHERE activity_date_key BETWEEN 10000101 AND 99991231 AND activity_date IS NOT NULL
