SELECT p_codigo, o.mail_tags_project AS mail_tags_project_x, o.mail_timestamp AS mail_timestamp_x, open_timestamp,
       opened, k.mail_tags_project AS mail_tags_project_y, k.mail_timestamp AS mail_timestamp_y, click_link, clicked
FROM ${cohort}
LEFT JOIN (SELECT *, 1 AS opened FROM ${study_opens}) o USING (p_codigo)
LEFT JOIN (SELECT *, 1 AS clicked FROM ${study_clicks}) k USING (p_codigo)
