"""Column expressions and NumPy helpers for vector operations."""
