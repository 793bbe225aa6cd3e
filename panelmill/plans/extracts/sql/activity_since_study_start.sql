SELECT * FROM behav_activity_ft WHERE activity_date_key > 20220301
