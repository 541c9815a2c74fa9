"""Column expressions for object names, checksums, event messages and timestamps."""
