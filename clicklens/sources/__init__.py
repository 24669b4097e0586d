"""Readers and writers: stored tables, CSV files, SQLite files and SQL text."""
