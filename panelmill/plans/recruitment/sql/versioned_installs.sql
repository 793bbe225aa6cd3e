SELECT * EXCLUDE (api_level),
       CASE WHEN api_level = 31 THEN '12' WHEN api_level = 30 THEN '11' WHEN api_level = 29 THEN '10'
            WHEN api_level = 28 THEN '9' WHEN api_level < 28 THEN 'Other' END AS Android_vers
FROM (SELECT *, CASE WHEN regexp_full_match(trim(pdev_os, ' '), '[+-]?[0-9.]+')
                     THEN TRY_CAST(pdev_os AS DOUBLE) END AS api_level
      FROM panelistas_devices)
