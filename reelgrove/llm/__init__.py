"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Reporting operators ignore all other
columns, while filters and transformations pass them through, so no column name is reserved. A word
is a run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""
