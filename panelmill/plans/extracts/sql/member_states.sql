SELECT p_codigo, pdev_session_status AS state_x, geo_state AS state_y
FROM ${cohort} LEFT JOIN panelistas_devices ON pdev_p_id = p_id LEFT JOIN geoloc_state ON panelist_code = p_codigo
