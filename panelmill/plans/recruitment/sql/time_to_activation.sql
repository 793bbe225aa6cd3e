WITH firsts AS (
    SELECT p_id, enc_nombre, min(evt_fecha_creacion) AS invited_at
    FROM ${invitations} WHERE evt_fecha_creacion IS NOT NULL GROUP BY ALL
), waits AS (
    SELECT enc_nombre, CASE WHEN invited_at < TIMESTAMP '2022-03-02 00:03:15' THEN 'soft' ELSE 'full' END AS Launch,
           (SELECT min(epoch_us(evt_fecha_creacion) - epoch_us(invited_at)) // 1000000 FROM ${activations} a
            WHERE a.p_id = f.p_id AND a.enc_nombre = f.enc_nombre AND evt_fecha_creacion >= invited_at) AS wait
    FROM firsts f
), ranked AS (
    SELECT *, count(wait) OVER (PARTITION BY enc_nombre, Launch ORDER BY wait) AS reached,
           count(wait) OVER (PARTITION BY enc_nombre, Launch) AS total
    FROM waits
)
SELECT enc_nombre, Launch, count(*) AS invited, count(wait) AS activated,
       min(wait) FILTER (reached * 2 >= total) AS median_seconds,
       min(wait) FILTER (reached * 10 >= total * 9) AS p90_seconds, avg(wait) AS mean_seconds
FROM ranked GROUP BY ALL
