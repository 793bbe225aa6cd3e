SELECT p_codigo, enc_nombre, SEL, p_pais, p_sexo, born_on AS p_fecha_nacimiento,
       p_fecha_registro::DATE AS p_fecha_registro, p_estado, pdev_p_id, pdev_creation_timestamp,
       pdev_last_login_timestamp, pdev_session_status, pdev_platform, pdev_os, pv_valor, pdev_version_code,
       pdev_version_name, installed_before, logged_in_after, coalesce(hit, 0) AS activated, geo_state AS geoloc_state,
       frozen, age_range, Launch, device_key, N, meter_status, region, age, number_of_months, seniority, Android_vers,
       opened, clicked, Additional_test, Days
FROM ${invitation_profiles}
LEFT JOIN (SELECT p_codigo, 1 AS hit FROM ${activations}) USING (p_codigo)
LEFT JOIN (SELECT panelist_code AS p_codigo, geo_state FROM geoloc_state) USING (p_codigo)
LEFT JOIN (SELECT p_codigo, 1 AS opened FROM ${study_opens}) USING (p_codigo)
LEFT JOIN (SELECT p_codigo, 1 AS clicked FROM ${study_clicks}) USING (p_codigo)
LEFT JOIN (SELECT p_codigo, region FROM ${member_region}) USING (p_codigo)
LEFT JOIN ${primary_device} USING (p_codigo)
LEFT JOIN ${record_totals} USING (p_codigo)
