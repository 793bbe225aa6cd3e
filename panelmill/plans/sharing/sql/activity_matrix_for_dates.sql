SELECT p_codigo,
       count(*) FILTER (record_date = '2022-06-25') AS d_2022_06_25,
       count(*) FILTER (record_date = '2022-06-26') AS d_2022_06_26,
       count(*) FILTER (record_date = '2022-06-27') AS d_2022_06_27,
       count(*) FILTER (record_date = '2022-06-28') AS d_2022_06_28,
       count(*) FILTER (record_date = '2022-06-29') AS d_2022_06_29,
       count(*) FILTER (record_date = '2022-06-30') AS d_2022_06_30,
       count(*) FILTER (record_date = '2022-07-01') AS d_2022_07_01,
       count(*) FILTER (record_date BETWEEN '2022-06-25' AND '2022-07-01') AS Days
FROM ${cohort_records} GROUP BY p_codigo
