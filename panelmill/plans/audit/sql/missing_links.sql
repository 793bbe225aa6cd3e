SELECT comp_source_var_name AS Variable_Name,
       string_agg(coalesce(cam_nombre, 'NA'), ', ' ORDER BY coalesce(cam_nombre, 'NA'))
           AS Campaign_with_UnconnectedVariables
FROM ${missing_link_pairs} GROUP BY comp_source_var_name HAVING Campaign_with_UnconnectedVariables <> ''
