"""Column expressions shared by the operators (parsing, keyed draws, rounding)."""
