SELECT 'variable_missing_campaign_df_2022_07_01.csv' AS export_name, Variable_Name AS source_variable,
       NULL AS wrong_target, Campaign_with_UnconnectedVariables AS campaigns, NULL AS current_panel,
       NULL AS correct_panel
FROM ${missing_links}
UNION ALL
SELECT 'output_df1_2022_07_01.csv', *, NULL, NULL FROM ${majority_deviations}
UNION ALL
SELECT 'output_df2_2022_07_01.csv', NULL, NULL, * FROM ${panel_corrections}
