"""The graph of hunters, treasures, cities and countries."""
