SELECT i.*, a.born_on, a.age, a.age_range,
       date_diff('month', date_trunc('month', i.p_fecha_registro), date_trunc('month', evt_fecha_creacion))::INT
           AS number_of_months,
       CASE WHEN number_of_months < 4 THEN 1 WHEN number_of_months < 12 THEN 2 WHEN number_of_months < 36 THEN 3
            WHEN number_of_months < 72 THEN 4 WHEN number_of_months >= 72 THEN 5 END AS seniority,
       CASE evt_fecha_creacion < TIMESTAMP '2022-03-02 00:03:15' WHEN true THEN 'soft' WHEN false THEN 'full' END
           AS Launch,
       (i.p_estado IS NOT DISTINCT FROM 81)::INT AS frozen,
       (enc_nombre = 'app_MX_AB')::INT AS Additional_test
FROM ${invitations} i JOIN ${aged_members} a USING (p_id)
