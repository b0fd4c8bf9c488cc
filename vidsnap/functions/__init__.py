"""Column expressions: ids, dates, text, hashtags, JSON and counters."""
