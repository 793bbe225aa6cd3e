SELECT event_type, mail_tags_panelist AS panelist_code, mail_tags_project, mail_timestamp,
       CASE event_type WHEN 'Open' THEN open_timestamp END AS open_timestamp,
       CASE event_type WHEN 'Click' THEN click_link END AS click_link,
       CASE event_type WHEN 'Click' THEN click_link_tags END AS click_link_tags
FROM mail_log WHERE event_type IN ('Open', 'Click') AND regexp_full_match(mail_tags_project, 'study_[1-6]')
