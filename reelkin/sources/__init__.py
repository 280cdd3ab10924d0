"""Readers and writers for tables, CSV folders, topics and the shared work folder."""
