SELECT p_codigo, enc_nombre, p_pais, pdev_creation_timestamp, pdev_last_login_timestamp,
       installed_before, logged_in_after
FROM ${invitation_installs}
