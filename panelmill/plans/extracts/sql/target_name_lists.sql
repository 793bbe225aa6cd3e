SELECT comp_source_var_name, string_agg(coalesce(vd_nombre, 'NA'), ', ' ORDER BY coalesce(vd_nombre, 'NA')) AS targets
FROM (SELECT DISTINCT comp_source_var_name, vd_nombre FROM ${named_mappings}) GROUP BY ALL
