SELECT *, (SELECT min(evt_fecha_creacion) FROM ${activations} a
           WHERE a.p_codigo = i.p_codigo AND a.enc_nombre = i.enc_nombre
             AND evt_fecha_creacion BETWEEN invited_at AND invited_at + INTERVAL 7 DAY) AS activated_at
FROM (SELECT DISTINCT p_codigo, enc_nombre, evt_fecha_creacion AS invited_at
      FROM ${invitations} WHERE evt_fecha_creacion IS NOT NULL) i
