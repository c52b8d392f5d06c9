"""Column functions: native expressions, no Python evaluation."""
