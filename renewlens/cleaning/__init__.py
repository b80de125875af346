"""Transformations from staged text to typed tables with one row per customer."""
