SELECT strftime(load_date, 'daily_records_%Y_%m_%d.csv') AS file_name, count(*) AS records
FROM daily_records GROUP BY ALL
