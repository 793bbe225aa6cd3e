-- The events of known members on a study survey, with the member's columns.
SELECT m.*, e.*, s.cat_nombre AS enc_nombre
FROM panelistas m
JOIN eventos_panelista e ON e.evt_p_id = m.p_id
JOIN catalogos s ON s.cat_tipo = 'encuesta' AND s.cat_id = e.evt_enc_id
WHERE s.cat_nombre IN ('app_BR', 'app_MX', 'app_PE', 'app_CO', 'app_AR', 'app_ES', 'app_MX_AB')
