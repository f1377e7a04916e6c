"""Column expressions: labels, keys, bins, and size-checked join helpers."""
