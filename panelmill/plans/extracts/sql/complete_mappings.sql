SELECT * FROM connector_mappings WHERE COLUMNS(*) IS NOT NULL
