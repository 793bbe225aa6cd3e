SELECT comp_source_var_name, vd_nombre, pa_nombre, cam_nombre
FROM (SELECT DISTINCT p_cam_id, unnest(CASE WHEN len(pa_nombres) > 0 THEN pa_nombres ELSE [NULL] END) AS pa_nombre
      FROM panelistas)
JOIN ${first_activity_campaigns} ON cam_id = p_cam_id
LEFT JOIN ${named_mappings} USING (comp_co_id)
GROUP BY ALL
