"""Readers for the school data store: its extract, its normalized tables and seed files."""
