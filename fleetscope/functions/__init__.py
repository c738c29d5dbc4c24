"""Column expressions and business classifiers."""
