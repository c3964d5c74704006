"""Batch jobs that set up, repair or rewrite tables."""
