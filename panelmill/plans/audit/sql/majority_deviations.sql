SELECT DISTINCT comp_source_var_name AS source_variable, vd_nombre AS wrong_target,
       cam_nombre AS Campaign_change_connection
FROM ${deviating_rows}
