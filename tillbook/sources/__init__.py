"""I/O for tables, landed pages, CSV files and the order feed."""
