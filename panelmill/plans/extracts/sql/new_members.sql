SELECT p_codigo, p_pais, p_fecha_registro FROM panelistas WHERE p_fecha_registro >= TIMESTAMP '2022-06-01'
