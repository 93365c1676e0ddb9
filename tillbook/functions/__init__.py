"""Column expressions for CSV text, numbers, dates, money and names."""
