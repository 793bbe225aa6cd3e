SELECT p_codigo, p_estado, evt_subtipo_participacion FROM ${activations}
