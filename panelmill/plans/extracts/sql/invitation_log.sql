SELECT p_codigo, enc_nombre, evt_fecha_creacion FROM ${invitations}
