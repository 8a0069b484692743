"""Readers and writers for input tables, landed files, databases and job output tables."""
