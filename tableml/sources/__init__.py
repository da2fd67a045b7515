"""Readers for the library's tables and for databases and text files."""
