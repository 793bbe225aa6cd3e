SELECT pdev_p_id, pdev_creation_timestamp, pdev_last_login_timestamp,
       coalesce(pdev_creation_timestamp < TIMESTAMP '2022-03-02 00:03:15', false)::INT AS installed_before,
       coalesce(pdev_last_login_timestamp >= TIMESTAMP '2022-03-02 00:03:15', false)::INT AS logged_in_after
FROM panelistas_devices
