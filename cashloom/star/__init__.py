"""The star schema: dimension and fact tables built from the raw tables."""
