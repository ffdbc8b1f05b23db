"""Text preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Reporting operators read only those columns; filters and
transforms pass all other columns through, regardless of name. Null text is treated as an empty string.
"""
