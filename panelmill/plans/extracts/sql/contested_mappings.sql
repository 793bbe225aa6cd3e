SELECT *, count(*) OVER same_name AS N
FROM connector_mappings WINDOW same_name AS (PARTITION BY comp_source_var_name)
QUALIFY count(DISTINCT comp_destination_vd_id) OVER same_name > 1
