SELECT * FROM ${member_region} WHERE p_codigo IN (SELECT p_codigo FROM ${invitations})
