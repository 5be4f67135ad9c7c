"""Readers and writers for input tables, the CSV meal log, photo directories and the result table."""
