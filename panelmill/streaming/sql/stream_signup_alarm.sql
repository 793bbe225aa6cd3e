SELECT source_variable, wrong_target, cam_nombre, signups, first_signup
FROM ${majority_deviations}
JOIN (SELECT cam_nombre, count(DISTINCT p_id) AS signups, min(p_fecha_registro) AS first_signup
      FROM ${recent_memberships} GROUP BY ALL) ON cam_nombre IS NOT DISTINCT FROM Campaign_change_connection
