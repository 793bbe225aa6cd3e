"""Recruiting members for the app study: who was invited, who activated, and whom to approach next."""
