SELECT * FROM ${study_events} WHERE evt_tipo = 20
