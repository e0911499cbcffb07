"""Text corpus preprocessing for LLM training: scoring, deduplication, redaction, tokenization and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Null text is always
treated as empty. Nothing else in the library depends on this package.
"""
