"""Readers and writers: stored tables, city CSV files, the message topic."""
