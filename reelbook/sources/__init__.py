"""Readers and writers: the raw tables, delimited exports and saved pages."""
