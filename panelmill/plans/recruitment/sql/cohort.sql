SELECT *, p_id IN (SELECT p_id FROM ${activations}) AS has_activated
FROM panelistas WHERE p_id IN (SELECT p_id FROM ${invitations})
