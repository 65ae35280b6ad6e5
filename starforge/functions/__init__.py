"""Column expressions: epoch conversion, calendar parts, keys and names."""
