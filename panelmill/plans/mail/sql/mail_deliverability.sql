SELECT mail_tags_project, date_trunc('week', mail_timestamp)::DATE AS week, count(DISTINCT mail) AS mails,
       count(DISTINCT mail) FILTER (event_type = 'Open') / nullif(mails, 0) AS open_rate,
       count(DISTINCT mail) FILTER (event_type = 'Click') / nullif(mails, 0) AS click_rate,
       count(DISTINCT mail) FILTER (event_type = 'Bounce') / nullif(mails, 0) AS bounce_rate,
       count(DISTINCT mail) FILTER (event_type = 'Complaint') / nullif(mails, 0) AS complaint_rate,
       count(*) - count(mail) AS unattributed_events
FROM (
    SELECT *, if(mail_tags_panelist IS NULL OR mail_timestamp IS NULL, NULL, (mail_tags_panelist, mail_timestamp)) AS mail
    FROM mail_log
)
GROUP BY mail_tags_project, week
