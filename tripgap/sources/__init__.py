"""Readers and writers: input tables, file formats, stored tables and the catalog."""
