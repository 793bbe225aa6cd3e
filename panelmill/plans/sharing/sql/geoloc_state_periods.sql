WITH changes AS (
    FROM geoloc_state WHERE geo_date IS NOT NULL
    QUALIFY geo_id = max(geo_id) OVER (PARTITION BY panelist_code, geo_date)
), starts AS (
    FROM changes WINDOW w AS (PARTITION BY panelist_code ORDER BY geo_date)
    QUALIFY row_number() OVER w = 1 OR geo_state IS DISTINCT FROM lag(geo_state) OVER w
)
SELECT panelist_code, geo_date AS valid_from,
       lead(geo_date) OVER (PARTITION BY panelist_code ORDER BY geo_date) AS valid_to, geo_state
FROM starts
