SELECT *, max(pdev_last_login_timestamp) OVER (PARTITION BY pdev_p_id) AS last_login_any
FROM ${versioned_installs}
WHERE pdev_p_id IS NOT NULL
QUALIFY pdev_creation_timestamp = max(pdev_creation_timestamp) OVER (PARTITION BY pdev_p_id)
