"""Column expressions: parsing, classification and arithmetic."""
