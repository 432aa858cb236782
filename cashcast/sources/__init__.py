"""Reading the raw tables, parsing landing files and writing result tables."""
