SELECT * FROM ${mapping_snapshot} JOIN ${majority_targets} USING (comp_source_var_name)
WHERE vd_nombre <> majority_target
