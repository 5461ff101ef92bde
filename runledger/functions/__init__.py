"""Column expressions for exact decimal arithmetic, text and JSON parsing, and dates and times."""
