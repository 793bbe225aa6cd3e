WITH sets AS (
    SELECT comp_co_id, count(*) AS links,
           list((comp_source_var_name, comp_destination_vd_id) ORDER BY comp_source_var_name, comp_destination_vd_id)
               AS elements
    FROM (SELECT DISTINCT * FROM connector_mappings WHERE comp_co_id IS NOT NULL) GROUP BY comp_co_id
)
SELECT comp_co_id, links, min(comp_co_id) OVER alike AS variant_id, count(*) OVER alike AS variant_size
FROM sets WINDOW alike AS (PARTITION BY elements)
