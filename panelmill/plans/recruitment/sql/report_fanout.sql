SELECT *, invitations * greatest(activations, 1) * greatest(app_answers, 1) * greatest(sel_answers, 1)
          * greatest(latest_devices, 1) * greatest(geoloc_rows, 1) * greatest(open_rows, 1) * greatest(click_rows, 1)
          AS report_rows
FROM (
    SELECT p_codigo,
           (SELECT count(*) FROM ${invitations} i WHERE i.p_id = c.p_id) AS invitations,
           (SELECT count(*) FROM ${activations} a WHERE a.p_id = c.p_id) AS activations,
           (SELECT count(*) FROM panelistas_variables_select WHERE pv_p_id = p_id AND pv_vd_id BETWEEN 101 AND 104)
               AS app_answers,
           (SELECT count(*) FROM panelistas_variables_select WHERE pv_p_id = p_id AND pv_vd_id BETWEEN 201 AND 205)
               AS sel_answers,
           (SELECT count(*) FROM ${latest_installs} WHERE pdev_p_id = p_id) AS latest_devices,
           (SELECT count(*) FROM geoloc_state WHERE panelist_code = p_codigo) AS geoloc_rows,
           (SELECT count(*) FROM ${study_opens} o WHERE o.p_codigo = c.p_codigo) AS open_rows,
           (SELECT count(*) FROM ${study_clicks} k WHERE k.p_codigo = c.p_codigo) AS click_rows
    FROM ${cohort} c
)
