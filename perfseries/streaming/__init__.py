"""Structured Streaming imports of captures and monitoring documents."""
