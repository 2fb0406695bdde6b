"""Column expressions: parsing, text cleaning and actuarial formulas."""
