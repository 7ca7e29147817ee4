"""Stage documents imported from CSV, and treasure documents exported as JSON."""
