WITH voters AS (
    SELECT DISTINCT p_pais, comp_source_var_name AS source_variable, vd_nombre, pa_nombre, cam_nombre
    FROM ${audited_memberships} JOIN ${named_mappings} USING (comp_co_id)
    WHERE p_fecha_registro >= TIMESTAMP '2022-06-01' AND vd_nombre IS NOT NULL
), votes AS (
    SELECT p_pais, source_variable, vd_nombre, count(*) AS n FROM voters GROUP BY ALL
), majorities AS (
    SELECT p_pais, source_variable, first(vd_nombre ORDER BY n DESC, vd_nombre) AS majority_target,
           max(n) AS majority_votes
    FROM votes GROUP BY ALL
)
SELECT DISTINCT p_pais, source_variable, vd_nombre AS wrong_target, cam_nombre, majority_target, n AS wrong_votes,
       majority_votes
FROM voters JOIN votes USING (p_pais, source_variable, vd_nombre) JOIN majorities USING (p_pais, source_variable)
WHERE vd_nombre <> majority_target
