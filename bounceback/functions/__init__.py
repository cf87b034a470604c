"""Column expressions for timestamp arithmetic, text cleaning and row-level clinical rules."""
