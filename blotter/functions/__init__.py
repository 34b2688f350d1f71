"""Column expressions for parsing, timestamp arithmetic and geometry encoding."""
