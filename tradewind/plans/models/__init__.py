"""Models trained on the feed's data."""
