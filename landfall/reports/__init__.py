"""Read-only reports on topics, files and ingested tables."""
