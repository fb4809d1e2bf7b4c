"""DataFrame transformations that build the dimensions, facts, marts and reports."""
