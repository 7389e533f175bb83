"""Column builders shared by the operators: ratios, scoring and joins helpers."""
