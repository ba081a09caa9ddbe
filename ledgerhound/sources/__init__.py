"""I/O for input tables, CSV files, stored tables, databases and scratch space."""
