SELECT p_codigo, p_fecha_registro,
       date_diff('month', date_trunc('month', p_fecha_registro), TIMESTAMP '2022-07-01')::INT AS number_of_months
FROM panelistas
