"""Column expressions: text splitting and UTF-8, JSON event fields and times, time buckets."""
