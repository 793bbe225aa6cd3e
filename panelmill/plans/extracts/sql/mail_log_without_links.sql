SELECT mail_tags_panelist, mail_tags_project, event_type, mail_timestamp, open_timestamp FROM mail_log
