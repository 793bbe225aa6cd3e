SELECT comp_source_var_name, comp_destination_vd_id, N AS votes
FROM ${sorted_link_counts} WHERE comp_destination_vd_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY comp_source_var_name ORDER BY N DESC, comp_destination_vd_id) = 1
