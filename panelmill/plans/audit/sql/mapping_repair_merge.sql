WITH repairs AS (
    SELECT unnest((SELECT list(DISTINCT comp_co_id) FROM ${recent_memberships} WHERE comp_co_id IS NOT NULL))
               AS comp_co_id,
           comp_source_var_name, majority_target, right_id
    FROM ${majority_targets}
    JOIN (SELECT cat_nombre AS majority_target, min(cat_id) AS right_id FROM catalogos WHERE cat_tipo = 'variable'
          GROUP BY ALL) USING (majority_target)
)
SELECT comp_co_id, comp_source_var_name,
       CASE WHEN vd_nombre <> majority_target THEN right_id ELSE comp_destination_vd_id END AS comp_destination_vd_id,
       CASE WHEN vd_nombre <> majority_target THEN 'updated' ELSE 'kept' END AS change_kind
FROM ${named_mappings} LEFT JOIN repairs USING (comp_co_id, comp_source_var_name)
UNION ALL
SELECT comp_co_id, comp_source_var_name, right_id, 'inserted'
FROM repairs
SEMI JOIN ${common_variables} USING (comp_source_var_name)
ANTI JOIN connector_mappings USING (comp_co_id, comp_source_var_name)
