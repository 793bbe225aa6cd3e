SELECT p_codigo, born_on, p_fecha_registro::DATE AS registered_on FROM ${aged_members}
