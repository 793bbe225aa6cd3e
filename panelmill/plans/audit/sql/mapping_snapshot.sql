SELECT comp_source_var_name, vd_nombre, pa_nombre, cam_nombre
FROM ${recent_memberships} LEFT JOIN ${named_mappings} USING (comp_co_id)
GROUP BY ALL
