"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that run a job never modify their input: they use a fresh sandbox inside the shared
directory. Each module has a companion ``*_sql`` module with an independent reference implementation
in DuckDB SQL, and the tests compare their results.
"""
