SELECT grouping(c.p_pais, c.p_sexo, age_range)::INT AS totalled, c.p_pais, c.p_sexo, age_range,
       count(*) AS invited, count(*) FILTER (has_activated) AS activated, activated / invited AS activation_rate
FROM ${cohort} c JOIN ${aged_members} USING (p_id)
GROUP BY CUBE (c.p_pais, c.p_sexo, age_range) HAVING count(*) > 0
