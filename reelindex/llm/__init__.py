"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

The operators take a DataFrame with an integer ``doc_id`` and a string ``text``. They only read the columns named in
their documentation, so other columns may have any name. Nothing outside this package depends on it.
"""
