SELECT p_codigo, p_pais, p_sexo, age_range, count(*) OVER cell AS eligible,
       row_number() OVER (cell ORDER BY sha256('wave1:' || p_codigo)) AS draw_rank
FROM ${aged_members}
WHERE p_estado = 70 AND p_pais IN ('BR', 'MX', 'PE', 'CO', 'AR', 'ES') AND age_range IS NOT NULL
  AND p_id NOT IN (SELECT p_id FROM ${invitations})
WINDOW cell AS (PARTITION BY p_pais, p_sexo, age_range)
QUALIFY (draw_rank - 1) * 10 < eligible
