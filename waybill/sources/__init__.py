"""Schemas, readers and writers for all file and database I/O."""
