"""Column expressions for dates, text, phone entries and names."""
