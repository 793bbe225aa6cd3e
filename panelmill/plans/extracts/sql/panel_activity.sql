SELECT p_codigo, panelist_state, device_key, activity_date_key, activity_time_key, activity_type, device_type,
       device_installation_status, device_activity_status, device_first_activity_at_date_key
FROM behav_activity_ft JOIN panelistas USING (panelist_key) LEFT JOIN device_dm USING (device_key)
WHERE activity_date_key > 20220301 AND activity_type = 'all'
