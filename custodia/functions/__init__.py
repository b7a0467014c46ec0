"""Column expressions: masking, casts, flags, key parsing and formatting."""
