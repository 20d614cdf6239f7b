"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenisation.

Operators take a DataFrame with ``doc_id`` and ``text`` and read only the columns they specify, so extra columns never
collide with their output. Empty input produces empty output. Nothing else in the library imports this package.
"""
