SELECT p_codigo, age, age_range FROM ${aged_members}
