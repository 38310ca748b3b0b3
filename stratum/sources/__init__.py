"""Reading and writing the warehouse's tables and feed files."""
