-- The snapshot as it was at the start of each day of May and June and of 1 July, with each row's majority target.
WITH snapshots AS (
    SELECT DISTINCT as_of::DATE AS as_of, comp_source_var_name, vd_nombre, pa_nombre, cam_nombre
    FROM generate_series(TIMESTAMP '2022-05-01', TIMESTAMP '2022-07-01', INTERVAL 1 DAY) AS days(as_of)
    JOIN ${audited_memberships} ON p_fecha_registro >= as_of - INTERVAL 1 MONTH AND p_fecha_registro < as_of
    LEFT JOIN ${named_mappings} USING (comp_co_id)
    WHERE p_pais = 'ES'
), majorities AS (
    SELECT as_of, comp_source_var_name, vd_nombre AS majority_target
    FROM snapshots WHERE vd_nombre IS NOT NULL GROUP BY as_of, comp_source_var_name, vd_nombre
    QUALIFY row_number() OVER (PARTITION BY as_of, comp_source_var_name ORDER BY count(*) DESC, vd_nombre) = 1
)
SELECT * FROM snapshots LEFT JOIN majorities USING (as_of, comp_source_var_name)
