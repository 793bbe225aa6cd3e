SELECT geo_id, panelist_code AS p_codigo, geo_state AS geoloc_state, geo_date FROM geoloc_state
