SELECT p_codigo, enc_nombre, evt_fecha_creacion, SEL, p_pais, p_sexo, p_fecha_nacimiento, p_fecha_registro, p_estado,
       pdev_p_id, pdev_creation_timestamp, pdev_last_login_timestamp, pdev_session_status, pdev_platform, pdev_os,
       pv_valor, pdev_version_code, pdev_version_name
FROM ${invitation_profiles}
