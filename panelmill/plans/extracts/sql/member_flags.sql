SELECT p_codigo, (p_estado IS NOT DISTINCT FROM 81)::INT AS frozen, (meter_status = 'running')::INT AS metering
FROM panelistas
