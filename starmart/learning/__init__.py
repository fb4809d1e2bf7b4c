"""Models trained on the warehouse data."""
