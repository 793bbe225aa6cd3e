SELECT DISTINCT p_codigo, comp_source_var_name AS source_variable, comp_destination_vd_id AS wrong_target_id, cam_id,
       vd_nombre AS wrong_target, majority_target,
       (SELECT count(*) FROM panelistas_variables_select WHERE pv_p_id = p_id AND pv_vd_id = comp_destination_vd_id)
           AS stored_answers
FROM (SELECT DISTINCT cam_id, comp_co_id FROM ${recent_memberships})
JOIN (SELECT DISTINCT * FROM ${named_mappings}) USING (comp_co_id)
JOIN ${majority_targets} USING (comp_source_var_name)
JOIN panelistas ON p_cam_id = cam_id
WHERE vd_nombre <> majority_target
