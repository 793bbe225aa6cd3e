SELECT comp_source_var_name FROM ${mapping_snapshot} WHERE comp_source_var_name IS NOT NULL GROUP BY ALL
HAVING 2 * count(DISTINCT [cam_nombre]) > (SELECT count(DISTINCT [cam_nombre]) FROM ${mapping_snapshot})
