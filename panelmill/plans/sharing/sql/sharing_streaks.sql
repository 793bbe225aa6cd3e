WITH marked AS (
    SELECT *, record_date - lag(record_date) OVER (PARTITION BY panelist_code ORDER BY record_date) - 1 AS gap
    FROM ${sharing_days} WHERE record_date < DATE '2022-07-01'
), runs AS (
    SELECT panelist_code, count(*) AS length, min(record_date) AS began, max(record_date) AS ended, max(gap) AS gap
    FROM (SELECT *, count(*) FILTER (gap > 0) OVER (PARTITION BY panelist_code ORDER BY record_date) AS run FROM marked)
    GROUP BY panelist_code, run
)
SELECT panelist_code, sum(length)::BIGINT AS shared_days, count(*) AS streaks, max(length) AS longest_streak,
       first(began ORDER BY length DESC, began) AS longest_start, coalesce(max(gap), 0) AS longest_gap,
       coalesce(max(length) FILTER (ended = DATE '2022-06-30'), 0) AS current_streak
FROM runs GROUP BY panelist_code
