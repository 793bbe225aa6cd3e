SELECT 'mapping_snapshot_2022_07_01.csv' AS export_name, * FROM ${mapping_snapshot}
