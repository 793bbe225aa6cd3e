WITH records AS (SELECT p_id, p_pais, record_date FROM ${sharing_days} JOIN panelistas ON panelist_code = p_codigo),
calendar AS (
    SELECT p_pais, unnest(generate_series(DATE '2022-03-02', DATE '2022-06-30', INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT p_pais FROM records)
)
SELECT c.p_pais, report_date,
       count(DISTINCT p_id) FILTER (record_date = report_date) AS active_1d,
       count(DISTINCT p_id) FILTER (record_date > report_date - 7) AS active_7d,
       count(DISTINCT p_id) AS active_28d
FROM calendar c
LEFT JOIN records r ON r.p_pais IS NOT DISTINCT FROM c.p_pais AND record_date BETWEEN report_date - 27 AND report_date
GROUP BY ALL
