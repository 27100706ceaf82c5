"""Data quality checks and reconciliations. Each takes a session and a folder of input tables."""
