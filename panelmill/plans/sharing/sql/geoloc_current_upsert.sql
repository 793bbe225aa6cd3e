SELECT panelist_code, geo_id, geo_state, geo_date FROM geoloc_state
QUALIFY row_number() OVER (PARTITION BY panelist_code ORDER BY geo_date DESC NULLS LAST, geo_id DESC) = 1
