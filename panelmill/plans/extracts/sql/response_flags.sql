SELECT p_codigo, coalesce(hit, 0) AS activated,
       CASE WHEN p_codigo IN (SELECT p_codigo FROM ${study_opens}) THEN 1 END AS opened
FROM ${cohort} LEFT JOIN (SELECT p_id, 1 AS hit FROM ${activations}) USING (p_id)
