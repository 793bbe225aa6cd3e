SELECT comp_source_var_name, count(DISTINCT [comp_destination_vd_id]) AS targets FROM connector_mappings GROUP BY ALL
