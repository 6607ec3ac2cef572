"""Readers and writers: input tables, raw extracts, catalog tables and scratch space."""
