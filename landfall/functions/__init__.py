"""Column expressions for text, time, JSON, CSV and Avro values."""
