"""Column expressions for cleaning text and parsing numbers, dates and JSON values."""
