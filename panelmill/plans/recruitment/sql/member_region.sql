SELECT p_codigo, p_pais, r.cat_nombre AS region
FROM panelistas
LEFT JOIN (FROM catalogos WHERE cat_tipo = 'ubicacion') l ON l.cat_id = p_ub_id
LEFT JOIN (FROM catalogos WHERE cat_tipo IN ('region_CL', 'region_AR', 'region_BR', 'region_MX', 'region_ES')) r
       ON r.cat_id = l.ub_nivel_1 AND r.cat_tipo = 'region_' || p_pais
