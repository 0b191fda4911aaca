"""Readers and writers for input tables, stored tables, files, databases and feeds."""
