"""Data sharing through the app: daily records and location permissions."""
