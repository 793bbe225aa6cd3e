SELECT count(*) AS completed FROM ${completion_events} WHERE evt_tipo = 21
