SELECT * FROM ${study_events} WHERE evt_tipo = 21 AND evt_subtipo_participacion IN ('CO_0', 'CO_1', 'CO_2', 'CO_3')
