"""Readers and writers: input tables, page files, the dashboard CSV and stored results."""
