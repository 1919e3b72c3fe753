"""Column expressions for text, licence plates, timestamps, ratios and HTML parsing."""
