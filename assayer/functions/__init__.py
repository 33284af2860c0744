"""Column-expression helpers: canonical types, number formatting, column paths, details JSON."""
