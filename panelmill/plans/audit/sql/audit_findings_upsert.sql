SELECT comp_source_var_name AS source_variable, vd_nombre AS wrong_target, cam_nombre,
       min(as_of) AS first_seen, max(as_of) AS last_seen, count(DISTINCT as_of) AS runs_seen,
       CASE WHEN first_seen = '2022-07-01' THEN 'new' WHEN last_seen < '2022-07-01' THEN 'gone' ELSE 'known' END
           AS standing
FROM ${daily_snapshots} WHERE day(as_of) = 1 AND vd_nombre <> majority_target
GROUP BY comp_source_var_name, vd_nombre, cam_nombre
