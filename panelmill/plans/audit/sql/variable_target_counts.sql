SELECT comp_source_var_name, vd_nombre, count(*) AS N,
       count(*) OVER (PARTITION BY comp_source_var_name) AS times_connected,
       row_number() OVER (ORDER BY comp_source_var_name NULLS FIRST, vd_nombre NULLS FIRST) AS sort_position
FROM ${mapping_snapshot} GROUP BY comp_source_var_name, vd_nombre
