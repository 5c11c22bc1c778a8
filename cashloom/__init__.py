"""Cash flow, revenue and income statement analytics on multi-company ERP data."""

__version__ = "0.2.0"
