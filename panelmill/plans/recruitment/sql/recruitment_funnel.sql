SELECT coalesce(enc_nombre, 'ALL') AS enc_nombre,
       count(DISTINCT p_id) AS invited,
       count(DISTINCT p_id) FILTER (p_codigo IN (SELECT p_codigo FROM ${study_opens})) AS opened,
       count(DISTINCT p_id) FILTER (p_codigo IN (SELECT p_codigo FROM ${study_clicks})) AS clicked,
       count(DISTINCT p_id) FILTER (p_id IN (SELECT p_id FROM ${activations})) AS activated,
       count(DISTINCT p_id) FILTER (p_codigo IN (SELECT p_codigo FROM ${record_totals})) AS sharing,
       count(DISTINCT p_id) FILTER (p_id IN (SELECT p_id FROM ${activations})) / nullif(count(DISTINCT p_id), 0)
           AS activation_rate
FROM ${invitations} i GROUP BY ROLLUP (i.enc_nombre)
