WITH sent AS (
    SELECT mail_tags_panelist, mail_tags_project FROM mail_log
    WHERE event_type = 'Send' AND regexp_full_match(mail_tags_project, 'study_[1-6]')
)
SELECT p_codigo, unnest((SELECT list(DISTINCT mail_tags_project) FROM sent)) AS mail_tags_project FROM ${cohort}
EXCEPT
SELECT * FROM sent
