"""Data integrity checks for the raw tables."""
