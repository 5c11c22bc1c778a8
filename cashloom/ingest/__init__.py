"""Flatten landed API responses into raw tables for each extraction run."""
