WITH delays AS (
    SELECT 'daily_records' AS table_name, (load_date - record_date)::INT AS delay_days FROM daily_records
    UNION ALL
    SELECT 'behav_activity_ft', (load_date - activity_date)::INT FROM ${dated_activity}
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY table_name, delay_days) AS loaded_rows,
       cume_dist() OVER (PARTITION BY table_name ORDER BY delay_days) AS share_loaded
FROM delays WHERE delay_days IS NOT NULL
