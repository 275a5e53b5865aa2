"""Declared schemas, readers and writers for the project's tables."""
