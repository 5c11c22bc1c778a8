"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Nothing else in the library depends on this subpackage. Unless documented otherwise, its operators
take DataFrames with ``doc_id`` and ``text`` columns. Null text is treated as empty.
"""
