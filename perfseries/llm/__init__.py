"""Training-data operators: quality, languages, duplicates, leaks, scoring, formats."""
