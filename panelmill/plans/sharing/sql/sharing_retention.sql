WITH member_weeks AS (
    SELECT p_codigo, date_trunc('week', activated_at)::DATE AS start_week,
           unnest(generate_series(0, (DATE '2022-06-27' - start_week) // 7))::INT AS weeks_since
    FROM ${first_activations}
), flagged AS (
    SELECT *, EXISTS (FROM daily_records WHERE panelist_code = p_codigo
                      AND date_trunc('week', record_date) = start_week + 7 * weeks_since) AS shared
    FROM member_weeks
)
SELECT start_week, weeks_since, count(*) AS members, count(*) FILTER (shared) AS retained,
       retained / members AS retention
FROM flagged GROUP BY start_week, weeks_since
