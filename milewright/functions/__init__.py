"""Column expressions that work in any batch or streaming ``select`` and never raise on malformed input."""
