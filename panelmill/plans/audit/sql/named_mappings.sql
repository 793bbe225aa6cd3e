SELECT m.*, cat_nombre AS vd_nombre
FROM connector_mappings m LEFT JOIN (FROM catalogos WHERE cat_tipo = 'variable') ON cat_id = comp_destination_vd_id
