SELECT * FROM ${audited_memberships} WHERE p_pais = 'ES' AND p_fecha_registro >= TIMESTAMP '2022-06-01'
