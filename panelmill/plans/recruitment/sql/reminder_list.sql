SELECT p_codigo, p_pais, last_invited,
       CASE WHEN p_codigo IN (SELECT p_codigo FROM ${study_clicks}) THEN 'clicked'
            WHEN p_codigo IN (SELECT p_codigo FROM ${study_opens}) THEN 'opened' ELSE 'silent' END AS reached
FROM ${cohort} JOIN (SELECT p_id, max(evt_fecha_creacion) AS last_invited FROM ${invitations} GROUP BY ALL) USING (p_id)
WHERE p_estado = 70 AND NOT has_activated AND last_invited <= TIMESTAMP '2022-06-24'
  AND NOT EXISTS (FROM mail_log WHERE mail_tags_panelist = p_codigo AND event_type IN ('Bounce', 'Complaint'))
