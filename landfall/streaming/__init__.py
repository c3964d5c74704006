"""Long-running jobs. Each starts and returns one streaming query with its own checkpoint."""
