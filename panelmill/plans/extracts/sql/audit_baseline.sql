WITH home AS (FROM ${mapping_snapshot} WHERE pa_nombre = 'panel_esp')
SELECT min(comp_source_var_name) AS baseline_variable, count(*) AS expected
FROM home WHERE comp_source_var_name = (SELECT min(comp_source_var_name) FROM home)
