"""Structured Streaming jobs that keep the reminder rows from the live log."""
