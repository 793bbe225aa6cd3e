SELECT panelist_code, geo_date, geo_id, geo_state
FROM geoloc_state QUALIFY geo_date = max(geo_date) OVER (PARTITION BY panelist_code)
