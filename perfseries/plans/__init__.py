"""Whole jobs built from the operators: imports and reports."""
