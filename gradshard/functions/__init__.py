"""Column expressions: hashing, losses, update rules and vector helpers."""
