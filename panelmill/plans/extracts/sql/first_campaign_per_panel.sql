SELECT * FROM (SELECT unnest(pa_nombres) AS pa_nombre, p_cam_id, p_fecha_registro FROM panelistas)
WHERE p_cam_id IS NOT NULL AND p_fecha_registro IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pa_nombre ORDER BY p_fecha_registro, p_cam_id) = 1
