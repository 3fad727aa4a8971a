"""Text corpus preparation for LLM training: filtering, deduplication, mixing and packing.

Operators take DataFrames with conventional column names, such as ``doc_id`` and ``text``. They read
only the columns they need, so extra input columns never collide with internal ones. The rest of
the library does not depend on this subpackage.
"""
