SELECT * FROM ${study_opens} UNION ALL BY NAME SELECT * FROM ${study_clicks}
