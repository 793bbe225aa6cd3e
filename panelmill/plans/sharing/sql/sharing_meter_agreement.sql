WITH app AS (SELECT DISTINCT p_codigo, record_date AS day, true AS by_app FROM ${cohort_records}),
meter AS (
    SELECT DISTINCT p_codigo, activity_date AS day, true AS by_meter
    FROM ${cohort} JOIN ${dated_activity} USING (panelist_key) JOIN ${smartphones} USING (device_key)
    WHERE activity_type = 'all'
)
SELECT p_codigo, count(*) FILTER (by_app AND by_meter) AS both_days,
       count(*) FILTER (by_meter IS NULL) AS app_only_days, count(*) FILTER (by_app IS NULL) AS meter_only_days,
       both_days / count(*) AS agreement
FROM app FULL JOIN meter USING (p_codigo, day)
WHERE day BETWEEN '2022-03-02' AND '2022-06-30' GROUP BY p_codigo
