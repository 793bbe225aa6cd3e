SELECT p_codigo,
       CASE WHEN p_estado = 81 THEN 'frozen' WHEN panelist_key IS NULL THEN 'unlinked' ELSE meter_status END
           AS meter_status
FROM panelistas
