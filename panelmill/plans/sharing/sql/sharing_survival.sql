WITH spans AS (
    SELECT p_pais, (max(record_date) - min(record_date) + 1)::INT AS duration_days,
           max(record_date) < DATE '2022-06-17' AS has_stopped
    FROM daily_records JOIN panelistas ON panelist_code = p_codigo
    WHERE record_date < DATE '2022-07-01' GROUP BY p_id, p_pais
), steps AS (
    SELECT p_pais, duration_days,
           (SELECT count(*) FROM spans o WHERE o.p_pais IS NOT DISTINCT FROM s.p_pais
            AND o.duration_days >= s.duration_days) AS at_risk,
           count(*) FILTER (has_stopped) AS stopped, count(*) FILTER (NOT has_stopped) AS censored
    FROM spans s GROUP BY p_pais, duration_days
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY p_pais ORDER BY duration_days) AS survival FROM steps
