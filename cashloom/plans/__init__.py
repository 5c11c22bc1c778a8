"""Batch jobs: each reads its inputs, runs the transformations and commits its output tables."""
