WITH snapshot AS ${mapping_snapshot}
SELECT comp_source_var_name, unnest((SELECT list(DISTINCT cam_nombre) FROM snapshot)) AS cam_nombre
FROM (SELECT DISTINCT comp_source_var_name FROM snapshot WHERE comp_source_var_name IS NOT NULL)
EXCEPT
SELECT comp_source_var_name, cam_nombre FROM snapshot
