"""Column expressions for parsing and formatting flight data text."""
