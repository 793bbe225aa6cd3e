SELECT DISTINCT panelist_key, device_key FROM behav_activity_ft
