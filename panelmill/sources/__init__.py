"""Data I/O: source tables with explicit schemas, CSV, JDBC, stored tables and shared scratch storage."""
