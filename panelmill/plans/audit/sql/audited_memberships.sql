-- Each active member of a campaign with a matching title, once per panel.
SELECT DISTINCT p_id, p_pais, p_fecha_registro, cam_id, cam_nombre, cam_primera_encuesta_co_id AS comp_co_id,
       unnest(CASE WHEN len(pa_nombres) > 0 THEN pa_nombres ELSE [NULL] END) AS pa_nombre
FROM panelistas JOIN campanyas ON cam_id = p_cam_id
WHERE p_estado = 70 AND cam_primera_encuesta_sm2_desk_title LIKE 'FIRST_ACTIVITY%'
