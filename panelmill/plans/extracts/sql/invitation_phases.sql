SELECT evt_p_id AS p_id, cat_nombre AS enc_nombre, evt_fecha_creacion,
       CASE evt_fecha_creacion < TIMESTAMP '2022-03-02 00:03:15' WHEN true THEN 'soft' WHEN false THEN 'full' END
           AS Launch
FROM eventos_panelista JOIN catalogos ON cat_tipo = 'encuesta' AND cat_id = evt_enc_id
WHERE evt_tipo = 20 AND evt_p_id IS NOT NULL AND regexp_full_match(cat_nombre, 'app_(BR|MX|PE|CO|AR|ES|MX_AB)')
