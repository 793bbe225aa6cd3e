SELECT p_codigo, min(evt_fecha_creacion) AS activated_at
FROM ${activations} WHERE evt_fecha_creacion IS NOT NULL GROUP BY ALL
