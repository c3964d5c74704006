"""Output sinks: append-only tables, keyed tables, document folders and row writers."""
