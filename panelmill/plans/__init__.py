"""Panel jobs, organized into one package per domain.

A job is a function that takes ``PanelTables`` and settings and returns a DataFrame. Each package's ``queries``
module runs its jobs on a folder of Parquet tables with the default settings, and its ``sql`` folder holds
equivalent SQL queries that the tests use as a reference.
"""
