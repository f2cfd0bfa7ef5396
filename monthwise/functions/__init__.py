"""Column expressions: scalar features, text parsing and statistical formulas."""
