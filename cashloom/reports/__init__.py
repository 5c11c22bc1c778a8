"""The cash, revenue and income-statement reports, for all companies and periods at once."""
