"""Target tables: naming, reading, and the full, append and upsert writes."""
