"""Data sources: topics, the schema registry, landing folders, object stores and tables."""
