"""Runnable jobs composed from the operators, one per reported query."""
