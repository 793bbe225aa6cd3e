SELECT panelist_code AS p_codigo, mail_tags_project, mail_timestamp, click_link, click_link_tags
FROM ${mail_events} WHERE event_type = 'Click'
