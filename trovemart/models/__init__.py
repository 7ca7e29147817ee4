"""Models trained on hunter activity."""
