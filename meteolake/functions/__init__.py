"""Column expressions: strict JSON, value conversions, UTC time arithmetic, labels and geometry."""
