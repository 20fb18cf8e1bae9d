"""I/O for input tables, raw files, result tables and scratch space."""
