"""Analytics for sales, customers, app sessions, reviews and survey responses."""
