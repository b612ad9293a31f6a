"""Data quality checks for delivered files, feeds, master data and stored results."""
