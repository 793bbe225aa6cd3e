SELECT mail_tags_project, date_trunc('hour', open_timestamp) AS hour_start, count(*) AS opens,
       count(DISTINCT mail_tags_panelist) AS openers
FROM (SELECT DISTINCT mail_tags_panelist, mail_tags_project, mail_timestamp, open_timestamp
      FROM mail_log WHERE event_type = 'Open' AND open_timestamp IS NOT NULL)
GROUP BY ALL
