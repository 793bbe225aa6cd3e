WITH entries AS (
    SELECT p_id, evt_fecha_creacion AS entered, enc_nombre = 'app_MX_AB' AS in_test
    FROM ${invitations} WHERE enc_nombre IN ('app_MX', 'app_MX_AB') AND evt_fecha_creacion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p_id ORDER BY evt_fecha_creacion, enc_nombre) = 1
), outcomes AS (
    SELECT in_test, EXISTS (FROM ${activations} a WHERE a.p_id = e.p_id
                            AND a.evt_fecha_creacion BETWEEN entered AND entered + INTERVAL 14 DAY) AS succeeded
    FROM entries e WHERE entered < TIMESTAMP '2022-06-17'
), arms AS (
    SELECT count(*) FILTER (NOT in_test) AS control_members,
           count(*) FILTER (NOT in_test AND succeeded) AS control_successes,
           count(*) FILTER (in_test) AS test_members,
           count(*) FILTER (in_test AND succeeded) AS test_successes,
           avg(succeeded::INT) FILTER (in_test) - avg(succeeded::INT) FILTER (NOT in_test) AS rate_difference,
           avg(succeeded::INT) AS p
    FROM outcomes
)
SELECT * EXCLUDE (p),
       CASE WHEN p > 0 AND p < 1
            THEN rate_difference / sqrt(p * (1 - p) * (1 / nullif(control_members, 0) + 1 / nullif(test_members, 0)))
       END AS z_score
FROM arms
