"""Column expressions: dates, code labels, exact arithmetic and option pricing."""
