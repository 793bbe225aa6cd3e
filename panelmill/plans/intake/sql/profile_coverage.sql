WITH given AS (
    SELECT *, count(*) OVER (PARTITION BY p_id, pv_vd_id) AS options,
           count(*) OVER (PARTITION BY p_pais, pv_vd_id, pv_valor) AS givers
    FROM (SELECT DISTINCT p_id, p_pais, pv_vd_id, pv_valor
          FROM panelistas_variables_select JOIN panelistas ON p_id = pv_p_id
          WHERE pv_vd_id IS NOT NULL AND pv_valor IS NOT NULL)
)
SELECT p_pais, pv_vd_id,
       (SELECT cat_nombre FROM catalogos WHERE cat_tipo = 'variable' AND cat_id = pv_vd_id) AS vd_nombre,
       count(DISTINCT p_id) AS answered, count(DISTINCT p_id) FILTER (options > 1) AS conflicting,
       count(DISTINCT p_id) / (SELECT count(*) FROM panelistas m WHERE m.p_pais IS NOT DISTINCT FROM g.p_pais)
           AS coverage,
       first(pv_valor ORDER BY givers DESC, pv_valor) AS commonest_value
FROM given g GROUP BY p_pais, pv_vd_id
