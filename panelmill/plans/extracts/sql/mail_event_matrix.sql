SELECT mail_tags_panelist, count(*) FILTER (event_type = 'Send') AS sends,
       count(*) FILTER (event_type = 'Open') AS opens, count(*) FILTER (event_type = 'Click') AS clicks,
       count(*) FILTER (event_type = 'Bounce') AS bounces, count(*) FILTER (event_type = 'Complaint') AS complaints
FROM mail_log WHERE mail_tags_panelist IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
