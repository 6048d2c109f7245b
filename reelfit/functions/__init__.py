"""Column expressions: title and genre features, clamping and error measures."""
