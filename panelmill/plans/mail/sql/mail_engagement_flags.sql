SELECT p_codigo, (o.n IS NOT NULL)::INT AS opened, (k.n IS NOT NULL)::INT AS clicked,
       coalesce(o.n, 0) AS open_rows, coalesce(k.n, 0) AS click_rows, first_open
FROM ${cohort}
LEFT JOIN (SELECT p_codigo, count(*) AS n, min(open_timestamp) AS first_open FROM ${study_opens} GROUP BY ALL) o
    USING (p_codigo)
LEFT JOIN (SELECT p_codigo, count(*) AS n FROM ${study_clicks} GROUP BY ALL) k USING (p_codigo)
