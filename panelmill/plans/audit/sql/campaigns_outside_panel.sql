WITH memberships AS ${recent_memberships}
SELECT cam_id, cam_nombre, pa_nombre AS current_panel, 'panel_esp' AS correct_panel, count(*) AS members,
       count(*) FILTER (p_id NOT IN (SELECT p_id FROM memberships WHERE pa_nombre = 'panel_esp')) AS members_misplaced
FROM memberships WHERE pa_nombre IS DISTINCT FROM 'panel_esp' GROUP BY cam_id, cam_nombre, pa_nombre
