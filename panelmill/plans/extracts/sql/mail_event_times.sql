SELECT mail_tags_panelist, event_type,
       CASE event_type WHEN 'Send' THEN mail_timestamp WHEN 'Open' THEN open_timestamp END AS happened_at
FROM mail_log
