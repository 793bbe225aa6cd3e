SELECT cam_nombre AS Change_panel_campaign, pa_nombre AS current_panel, 'panel_esp' AS correct_panel
FROM ${deviating_rows}
QUALIFY row_number() OVER (PARTITION BY pa_nombre ORDER BY comp_source_var_name, cam_nombre NULLS FIRST) = 1
