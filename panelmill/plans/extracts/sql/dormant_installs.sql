SELECT * FROM panelistas_devices
WHERE pdev_creation_timestamp < TIMESTAMP '2022-03-02' AND pdev_session_status <> 'CLOSED'
  AND (pdev_last_login_timestamp >= TIMESTAMP '2022-03-02') IS NOT TRUE
