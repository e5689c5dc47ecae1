"""Column expressions: vector distances and line parsers."""
