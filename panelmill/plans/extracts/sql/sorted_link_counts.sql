SELECT comp_source_var_name, comp_destination_vd_id, count(*) AS N FROM connector_mappings GROUP BY ALL
ORDER BY comp_source_var_name NULLS FIRST, N DESC, comp_destination_vd_id NULLS FIRST
