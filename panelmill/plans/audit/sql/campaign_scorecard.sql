SELECT *, missing_common = 0 AND wrongly_linked = 0 AND without_target = 0 AND other_panels = 0 AS clean
FROM (
    SELECT cam_nombre, count(DISTINCT comp_source_var_name) AS linked,
           (SELECT count(*) FROM ${missing_link_pairs} m JOIN ${common_variables} USING (comp_source_var_name)
            WHERE m.cam_nombre IS NOT DISTINCT FROM s.cam_nombre) AS missing_common,
           count(DISTINCT comp_source_var_name) FILTER (vd_nombre <> majority_target) AS wrongly_linked,
           count(DISTINCT comp_source_var_name) FILTER (vd_nombre IS NULL) AS without_target,
           count(DISTINCT [pa_nombre]) FILTER (pa_nombre IS DISTINCT FROM 'panel_esp') AS other_panels
    FROM ${mapping_snapshot} s LEFT JOIN ${majority_targets} USING (comp_source_var_name)
    GROUP BY cam_nombre
)
