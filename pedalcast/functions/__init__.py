"""Column expressions for parsing, wall-clock arithmetic, range checks and error metrics."""
