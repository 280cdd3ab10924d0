"""Column expressions for numbers, timestamps, JSON parsing and similarity measures."""
