"""Column expressions for text, dates, JSON values and names."""
