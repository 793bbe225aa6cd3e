SELECT p_codigo, coalesce(p_sexo, 0) AS p_sexo, coalesce(meter_status, 'none') AS meter_status FROM panelistas
