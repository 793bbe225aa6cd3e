SELECT cam_id, cam_nombre, cam_primera_encuesta_co_id AS comp_co_id
FROM campanyas WHERE regexp_matches(cam_primera_encuesta_sm2_desk_title, '^FIRST.ACTIVITY', 's')
