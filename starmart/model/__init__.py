"""Schema definitions for the source exports and warehouse tables."""
