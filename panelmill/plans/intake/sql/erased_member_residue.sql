WITH mentions(table_name, identifier_kind, identifier) AS (
    SELECT 'eventos_panelista', 'p_id', evt_p_id::VARCHAR FROM eventos_panelista
    UNION ALL SELECT 'panelistas_variables_select', 'p_id', pv_p_id::VARCHAR FROM panelistas_variables_select
    UNION ALL SELECT 'panelistas_devices', 'p_id', pdev_p_id::VARCHAR FROM panelistas_devices
    UNION ALL SELECT 'daily_records', 'p_codigo', panelist_code FROM daily_records
    UNION ALL SELECT 'geoloc_state', 'p_codigo', panelist_code FROM geoloc_state
    UNION ALL SELECT 'mail_log', 'p_codigo', mail_tags_panelist FROM mail_log
    UNION ALL SELECT 'behav_activity_ft', 'panelist_key', panelist_key::VARCHAR FROM behav_activity_ft
), known AS (
    SELECT unnest(['p_id', 'p_codigo', 'panelist_key']) AS identifier_kind,
           unnest([p_id::VARCHAR, p_codigo, panelist_key::VARCHAR]) AS identifier
    FROM panelistas
)
SELECT table_name, identifier_kind, identifier, count(*) AS remaining_rows
FROM mentions ANTI JOIN known USING (identifier_kind, identifier)
WHERE identifier IS NOT NULL GROUP BY ALL
