"""Models fitted to the cleaned tables."""
