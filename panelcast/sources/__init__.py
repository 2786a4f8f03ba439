"""I/O for input tables, CSV files, scratch space and incrementally updated tables."""
