"""Operators that prepare a text corpus for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- Each row is a separate document, even if its ID is null or the entire row is a duplicate.
- Null text is treated as an empty string. Text is never truncated.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
