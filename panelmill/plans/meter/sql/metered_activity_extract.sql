SELECT * FROM ${panel_activity} WHERE p_codigo IN (SELECT p_codigo FROM ${invitations})
