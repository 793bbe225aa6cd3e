SELECT pdev_p_id, pdev_creation_timestamp, pdev_last_login_timestamp, pdev_platform, pdev_os, pdev_version_code,
       Android_vers, last_login_any
FROM ${latest_installs}
