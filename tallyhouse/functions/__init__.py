"""Column expressions for strict text parsing, timestamp arithmetic and key formats."""
