"""Metered activity: member devices, usage volume and timing."""
