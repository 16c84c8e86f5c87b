"""Declared schemas, readers and writers of the subscriber tables."""
