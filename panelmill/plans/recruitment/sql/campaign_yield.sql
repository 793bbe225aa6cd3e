SELECT cam_id, cam_nombre, count(p_id) AS members, count(*) FILTER (p_estado = 70) AS still_active,
       count(has_activated) AS invited, count(*) FILTER (has_activated) AS activated,
       count(Days) FILTER (has_activated) AS sharing, activated / nullif(invited, 0) AS activation_rate
FROM campanyas
LEFT JOIN panelistas ON p_cam_id = cam_id
LEFT JOIN (SELECT p_id, has_activated FROM ${cohort}) USING (p_id)
LEFT JOIN ${record_totals} USING (p_codigo)
GROUP BY cam_id, cam_nombre
