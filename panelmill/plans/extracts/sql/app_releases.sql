SELECT pdev_p_id, pdev_version_code, nullif(pdev_version_name, '') AS pdev_version_name FROM panelistas_devices
