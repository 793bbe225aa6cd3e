SELECT panelist_code, record_date AS last_shared,
       lead(record_date) OVER (PARTITION BY panelist_code ORDER BY record_date) AS resumed_on,
       (coalesce(resumed_on, DATE '2022-07-01') - record_date - 1)::INT AS silent_days
FROM ${sharing_days} WHERE record_date < DATE '2022-07-01' QUALIFY silent_days >= 7
