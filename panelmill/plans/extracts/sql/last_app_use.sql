SELECT pdev_p_id, max(pdev_creation_timestamp) AS last_install, max(pdev_last_login_timestamp) AS last_login
FROM panelistas_devices GROUP BY ALL
