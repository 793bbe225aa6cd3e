SELECT i.*, interest.pv_valor, social.pv_valor AS SEL
FROM ${invitation_installs} i
LEFT JOIN (FROM panelistas_variables_select WHERE pv_vd_id BETWEEN 101 AND 104) interest ON interest.pv_p_id = i.p_id
LEFT JOIN (FROM panelistas_variables_select WHERE pv_vd_id BETWEEN 201 AND 205) social ON social.pv_p_id = i.p_id
