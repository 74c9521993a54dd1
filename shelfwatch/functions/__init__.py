"""Column expressions: time arithmetic, exact moments, strict JSON, URLs and market segments."""
