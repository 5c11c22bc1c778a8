"""Analyses and models that test the assumptions behind the reports."""
