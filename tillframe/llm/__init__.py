"""Prepare a text corpus for training language models: deduplicate, clean, score and tokenize.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Each input row is a document and produces one output row, even if its id is null or duplicated.
- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read implicitly. If an operator passes them through, its output columns
  overwrite input columns of the same name.
- Character offsets are 0-based code point indices, and spans are end-exclusive.

Nothing else in the library imports this package.
"""
