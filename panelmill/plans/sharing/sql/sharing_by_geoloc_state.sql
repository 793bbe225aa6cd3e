SELECT record_date, geo_id IS NOT NULL AS has_state, geo_state, count(*) AS members
FROM (
    SELECT record_date, geo_id, geo_state
    FROM ${sharing_days} d LEFT JOIN geoloc_state g ON g.panelist_code = d.panelist_code AND geo_date < record_date + 1
    QUALIFY row_number() OVER (PARTITION BY d.panelist_code, record_date ORDER BY geo_date DESC, geo_id DESC) = 1
)
GROUP BY ALL
