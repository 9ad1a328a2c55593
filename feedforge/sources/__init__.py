"""Readers and writers of the stored tables, always with declared schemas."""
