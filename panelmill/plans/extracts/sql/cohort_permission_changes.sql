SELECT panelist_code, geo_id, geo_state, geo_date
FROM geoloc_state WHERE panelist_code IN (SELECT p_codigo FROM ${invitations})
