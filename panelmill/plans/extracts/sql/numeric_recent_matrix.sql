SELECT p_codigo, d_2022_06_28::DOUBLE AS d_2022_06_28, d_2022_06_29::DOUBLE AS d_2022_06_29,
       d_2022_06_30::DOUBLE AS d_2022_06_30, (d_2022_06_28 + d_2022_06_29 + d_2022_06_30)::DOUBLE AS Days
FROM ${activity_matrix_for_dates}
