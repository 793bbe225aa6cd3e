SELECT p_codigo, count(*) FILTER (evt_tipo = 20) AS invitations, count(*) FILTER (evt_tipo = 21) AS activations,
       min(evt_fecha_creacion) FILTER (evt_tipo = 20) AS first_invited,
       max(evt_fecha_creacion) FILTER (evt_tipo = 20) AS last_invited,
       min(evt_fecha_creacion) FILTER (evt_tipo = 21) AS first_activated, bool_or(evt_tipo = 21)::INT AS activated
FROM (FROM ${invitations} UNION FROM ${activations}) GROUP BY p_codigo
