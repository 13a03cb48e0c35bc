"""Column expressions for time arithmetic, line parsing and report formatting."""
