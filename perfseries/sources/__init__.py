"""Readers: capture text, file tails, monitoring documents, console feeds, tables."""
