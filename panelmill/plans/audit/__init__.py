"""Audit how sign-up campaigns map their questionnaire variables to profile variables."""
