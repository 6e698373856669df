"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. See :mod:`snapmart.llm.documents` for the
conventions shared by all of its operators.
"""
