"""Readers for the project's tables, files and request bodies."""
