SELECT a.p_codigo, activated_at, mail_tags_project, open_timestamp,
       count(open_timestamp) OVER (PARTITION BY a.p_codigo) AS opens_before
FROM ${first_activations} a
LEFT JOIN (SELECT DISTINCT p_codigo, mail_tags_project, open_timestamp FROM ${study_opens}) o
       ON o.p_codigo = a.p_codigo AND open_timestamp BETWEEN activated_at - INTERVAL 7 DAY AND activated_at
QUALIFY row_number() OVER (PARTITION BY a.p_codigo ORDER BY open_timestamp DESC, mail_tags_project) = 1
