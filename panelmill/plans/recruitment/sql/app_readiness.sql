SELECT enc_nombre, Android_vers, installed_before, logged_in_after, count(DISTINCT p_id) AS invited,
       count(DISTINCT p_id) FILTER (has_activated) AS activated, activated / invited AS activation_rate
FROM ${invitation_installs} JOIN (SELECT p_id, has_activated FROM ${cohort}) USING (p_id)
GROUP BY enc_nombre, Android_vers, installed_before, logged_in_after
