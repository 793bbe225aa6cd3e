SELECT comp_co_id, comp_destination_vd_id, vd_nombre, count(*) AS source_count,
       string_agg(comp_source_var_name, ', ' ORDER BY comp_source_var_name) AS source_variables,
       (SELECT count(*) FROM campanyas WHERE cam_primera_encuesta_co_id = comp_co_id) AS campaigns
FROM (SELECT DISTINCT * FROM ${named_mappings})
WHERE comp_co_id IS NOT NULL AND comp_source_var_name IS NOT NULL AND comp_destination_vd_id IS NOT NULL
GROUP BY comp_co_id, comp_destination_vd_id, vd_nombre HAVING count(*) > 1
