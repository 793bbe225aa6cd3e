WITH checked(column_name, is_null, is_good) AS (
    SELECT 'evt_p_id', evt_p_id IS NULL, evt_p_id IN (SELECT p_id FROM panelistas) FROM eventos_panelista
    UNION ALL
    SELECT 'pv_p_id', pv_p_id IS NULL, pv_p_id IN (SELECT p_id FROM panelistas) FROM panelistas_variables_select
    UNION ALL
    SELECT 'pdev_p_id', pdev_p_id IS NULL, pdev_p_id IN (SELECT p_id FROM panelistas) FROM panelistas_devices
    UNION ALL
    SELECT 'panelist_code', panelist_code IS NULL, panelist_code IN (SELECT p_codigo FROM panelistas) FROM daily_records
    UNION ALL
    SELECT 'panelist_key', panelist_key IS NULL, panelist_key IN (SELECT panelist_key FROM panelistas)
    FROM behav_activity_ft
    UNION ALL
    SELECT 'device_key', device_key IS NULL, device_key IN (SELECT device_key FROM device_dm) FROM behav_activity_ft
    UNION ALL
    SELECT 'p_cam_id', p_cam_id IS NULL, p_cam_id IN (SELECT cam_id FROM campanyas) FROM panelistas
    UNION ALL
    SELECT 'evt_enc_id', evt_enc_id IS NULL, evt_enc_id IN (SELECT cat_id FROM catalogos WHERE cat_tipo = 'encuesta')
    FROM eventos_panelista
    UNION ALL
    SELECT 'comp_destination_vd_id', comp_destination_vd_id IS NULL,
           comp_destination_vd_id IN (SELECT cat_id FROM catalogos WHERE cat_tipo = 'variable')
    FROM connector_mappings
    UNION ALL
    SELECT 'p_fecha_nacimiento', p_fecha_nacimiento IS NULL, born_on IS NOT NULL FROM ${aged_members}
    UNION ALL
    SELECT 'activity_date_key', activity_date_key IS NULL,
           activity_date_key IN (SELECT activity_date_key FROM ${dated_activity})
    FROM behav_activity_ft
)
SELECT column_name, count(is_null) AS total_rows, count(*) FILTER (is_null) AS null_rows,
       count(*) FILTER (NOT is_null AND is_good IS NOT TRUE) AS bad_rows
FROM unnest(['evt_p_id', 'pv_p_id', 'pdev_p_id', 'panelist_code', 'panelist_key', 'device_key', 'p_cam_id',
             'evt_enc_id', 'comp_destination_vd_id', 'p_fecha_nacimiento', 'activity_date_key']) AS names(column_name)
LEFT JOIN checked USING (column_name)
GROUP BY column_name
