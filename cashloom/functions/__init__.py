"""Column-level business rules for the accounting data.

The helpers take and return Spark SQL expression strings, so they can be composed and passed
directly to ``selectExpr``, ``where`` or ``named``. All of them compile to built-in Spark functions.
"""
