SELECT pdev_p_id, pdev_os, Android_vers FROM ${versioned_installs}
