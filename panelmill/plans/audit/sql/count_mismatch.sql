WITH snapshot AS ${mapping_snapshot}, home AS (FROM snapshot WHERE pa_nombre = 'panel_esp')
SELECT comp_source_var_name, count(*) OVER (PARTITION BY comp_source_var_name) AS N, cam_nombre
FROM snapshot
QUALIFY N <> (SELECT count(*) FROM home WHERE comp_source_var_name = (SELECT min(comp_source_var_name) FROM home))
