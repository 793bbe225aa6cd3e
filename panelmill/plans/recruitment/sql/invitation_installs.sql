SELECT i.*, d.*,
       CASE WHEN p_pais IN ('AR', 'PE', 'CO', 'ES') THEN TIMESTAMP '2022-03-27 00:00:01'
            WHEN enc_nombre = 'app_MX_AB' THEN TIMESTAMP '2022-05-16 00:00:01'
            WHEN p_pais IN ('MX', 'BR') THEN TIMESTAMP '2022-03-02 00:00:01' END AS cutoff,
       CASE WHEN pdev_creation_timestamp IS NULL THEN 0 ELSE (pdev_creation_timestamp < cutoff)::INT END
           AS installed_before,
       CASE WHEN pdev_last_login_timestamp IS NULL THEN 0 ELSE (pdev_last_login_timestamp >= cutoff)::INT END
           AS logged_in_after
FROM ${described_invitations} i LEFT JOIN ${latest_installs} d ON d.pdev_p_id = i.p_id
