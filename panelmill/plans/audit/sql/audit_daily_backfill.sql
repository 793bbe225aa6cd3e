WITH snapshots AS (FROM ${daily_snapshots} WHERE as_of >= DATE '2022-06-25'),
missing AS (
    SELECT as_of, comp_source_var_name, cam_nombre
    FROM (SELECT DISTINCT as_of, comp_source_var_name FROM snapshots WHERE comp_source_var_name IS NOT NULL)
    JOIN (SELECT DISTINCT as_of, cam_nombre FROM snapshots) USING (as_of)
    EXCEPT
    SELECT as_of, comp_source_var_name, cam_nombre FROM snapshots
)
SELECT day::DATE AS as_of, count(s.as_of) AS snapshot_rows,
       count(DISTINCT [cam_nombre]) FILTER (s.as_of IS NOT NULL) AS campaigns,
       (SELECT count(DISTINCT comp_source_var_name) FROM missing m
        WHERE m.as_of = day AND m.cam_nombre IS DISTINCT FROM '') AS missing_link_rows,
       count(DISTINCT [comp_source_var_name, vd_nombre, cam_nombre]) FILTER (vd_nombre <> majority_target)
           AS deviation_rows,
       count(DISTINCT [pa_nombre]) FILTER (vd_nombre <> majority_target) AS correction_rows
FROM generate_series(TIMESTAMP '2022-06-25', TIMESTAMP '2022-07-01', INTERVAL 1 DAY) AS days(day)
LEFT JOIN snapshots s ON s.as_of = day
GROUP BY day
