"""Data quality checks that detect issues before cleaning and validate the results afterwards."""
