SELECT p_codigo, enc_nombre, evt_fecha_creacion, born_on AS p_fecha_nacimiento,
       p_fecha_registro::DATE AS p_fecha_registro, age, age_range, number_of_months, seniority, Launch, frozen,
       Additional_test
FROM ${described_invitations}
