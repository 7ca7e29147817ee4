"""Data sources and sinks: source tables, raw files, databases, weather services and stores."""
