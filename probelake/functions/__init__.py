"""Column expressions for object keys, JSON lines, timestamps and rates."""
