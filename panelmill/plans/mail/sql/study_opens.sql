SELECT panelist_code AS p_codigo, mail_tags_project, mail_timestamp, open_timestamp
FROM ${mail_events} WHERE event_type = 'Open'
