WITH records AS ${cohort_records},
cells AS (
    SELECT p_codigo, unnest((SELECT list(DISTINCT record_date) FROM records)) AS record_date
    FROM (SELECT DISTINCT p_codigo FROM records)
)
SELECT p_codigo, string_agg(coalesce(n, 0), ',' ORDER BY record_date) AS day_counts, sum(n)::BIGINT AS Days
FROM cells
LEFT JOIN (SELECT p_codigo, record_date, count(*) AS n FROM records GROUP BY ALL) USING (p_codigo, record_date)
GROUP BY p_codigo
