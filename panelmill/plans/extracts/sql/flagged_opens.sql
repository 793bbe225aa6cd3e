SELECT *, 1 AS opened FROM ${study_opens}
