SELECT p_codigo, i.pv_valor AS interest, s.pv_valor AS SEL
FROM panelistas
LEFT JOIN (FROM panelistas_variables_select WHERE pv_vd_id BETWEEN 101 AND 104) i ON i.pv_p_id = p_id
LEFT JOIN (FROM panelistas_variables_select WHERE pv_vd_id BETWEEN 201 AND 205) s ON s.pv_p_id = p_id
