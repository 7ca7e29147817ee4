"""Star schema table definitions, loads and maintenance."""
