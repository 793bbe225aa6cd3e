"""Explicit source table schemas. Nothing is inferred, so empty inputs or schema drift can't change a job's schema."""

SCHEMAS = {
    "panelistas": """
        p_id bigint, p_codigo string, p_pais string, p_sexo int, p_fecha_nacimiento string,
        p_fecha_registro timestamp_ntz, p_estado int, p_ub_id bigint, p_cam_id bigint, pa_nombres array<string>,
        panelist_key bigint, panelist_state string, meter_status string""",
    "eventos_panelista": """
        evt_p_id bigint, evt_enc_id bigint, evt_tipo int, evt_subtipo_participacion string,
        evt_fecha_creacion timestamp_ntz""",
    "panelistas_variables_select": "pv_p_id bigint, pv_vd_id bigint, pv_valor int",
    "panelistas_devices": """
        pdev_p_id bigint, pdev_creation_timestamp timestamp_ntz, pdev_last_login_timestamp timestamp_ntz,
        pdev_session_status string, pdev_platform string, pdev_os string, pdev_version_code int,
        pdev_version_name string""",
    "geoloc_state": "geo_id bigint, panelist_code string, geo_state string, geo_date timestamp_ntz",
    "daily_records": "panelist_code string, record_date date, load_date date",
    "behav_activity_ft": """
        panelist_key bigint, device_key bigint, activity_date_key int, activity_time_key int,
        activity_type string, load_date date""",
    "device_dm": """
        device_key bigint, device_type string, device_installation_status string, device_activity_status string,
        device_first_activity_at_date_key int""",
    "mail_log": """
        mail_tags_panelist string, mail_tags_project string, event_type string, mail_timestamp timestamp_ntz,
        open_timestamp timestamp_ntz, click_link string, click_link_tags string""",
    "campanyas": """
        cam_id bigint, cam_nombre string, cam_primera_encuesta_co_id bigint,
        cam_primera_encuesta_sm2_desk_title string""",
    "connector_mappings": "comp_co_id bigint, comp_source_var_name string, comp_destination_vd_id bigint",
    "catalogos": "cat_id bigint, cat_tipo string, cat_nombre string, ub_nivel_1 bigint",
}
