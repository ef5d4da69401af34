"""Column expressions: cleaning rules, UTC date arithmetic and strict JSON handling."""
