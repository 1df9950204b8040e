"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` (integer) and ``text`` columns, and handle edge cases alike:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each row is a separate document, even if its id is null or duplicated.
- Extra columns never collide with output columns: reports drop them, and filters pass them through unchanged.
- Empty input produces an empty DataFrame with the usual output schema.
"""
