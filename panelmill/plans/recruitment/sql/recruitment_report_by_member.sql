SELECT p_codigo, p_pais, region, enc_nombre, first_invited, invitations,
       EXISTS (FROM ${study_opens} o WHERE o.p_codigo = c.p_codigo)::INT AS opened,
       EXISTS (FROM ${study_clicks} k WHERE k.p_codigo = c.p_codigo)::INT AS clicked,
       has_activated::INT AS activated, geo_state AS geoloc_state, meter_status, device_key, N, Days
FROM ${cohort} c
JOIN (SELECT p_id, enc_nombre, evt_fecha_creacion AS first_invited, count(*) OVER (PARTITION BY p_id) AS invitations
      FROM ${invitations}
      QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY evt_fecha_creacion NULLS LAST, enc_nombre) = 1) USING (p_id)
LEFT JOIN (SELECT panelist_code AS p_codigo, geo_state FROM ${geoloc_current_upsert}) USING (p_codigo)
LEFT JOIN (SELECT p_codigo, region FROM ${member_region}) USING (p_codigo)
LEFT JOIN ${primary_device} USING (p_codigo)
LEFT JOIN ${record_totals} USING (p_codigo)
