"""Readers with declared schemas, the landing log and stored-table I/O."""
