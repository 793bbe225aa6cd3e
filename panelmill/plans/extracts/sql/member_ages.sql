SELECT p_codigo, p_fecha_nacimiento, age FROM ${aged_members}
