SELECT *,
       CASE WHEN regexp_full_match(p_fecha_nacimiento, '\d{4}-\d{2}-\d{2}') AND p_fecha_nacimiento >= '0001'
            THEN TRY_CAST(p_fecha_nacimiento AS DATE) END AS born_on,
       floor((DATE '2022-07-01' - born_on) / 365.25::DOUBLE)::INT AS age,
       CASE WHEN age < 16 THEN NULL WHEN age < 25 THEN '16_24' WHEN age < 35 THEN '25_34' WHEN age < 45 THEN '35_44'
            WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64' WHEN age >= 65 THEN '65+' END AS age_range
FROM panelistas
