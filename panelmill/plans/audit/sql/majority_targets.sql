SELECT comp_source_var_name, vd_nombre AS majority_target
FROM ${mapping_snapshot} WHERE comp_source_var_name IS NOT NULL AND vd_nombre IS NOT NULL
GROUP BY comp_source_var_name, vd_nombre
QUALIFY row_number() OVER (PARTITION BY comp_source_var_name ORDER BY count(*) DESC, vd_nombre) = 1
