SELECT * FROM eventos_panelista WHERE regexp_full_match(evt_subtipo_participacion, 'CO_[0-3]')
