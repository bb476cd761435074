"""Readers and writers for the landing zone, tables, topics and databases."""
