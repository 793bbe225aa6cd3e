SELECT p_codigo, number_of_months,
       1 + (number_of_months >= 4)::INT + (number_of_months >= 12)::INT + (number_of_months >= 36)::INT
         + (number_of_months >= 72)::INT AS seniority
FROM ${months_in_panel}
