"""Column expressions for timestamps, display formats, vectors and the broker wire format."""
