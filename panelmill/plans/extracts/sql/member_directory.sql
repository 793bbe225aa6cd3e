SELECT p_pais AS country, p_codigo AS code, meter_status AS "meter status" FROM panelistas
