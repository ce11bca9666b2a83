"""Text corpus preprocessing for language-model training.

Operators take documents with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, including duplicates and rows with a null ``doc_id``;
- other columns are passed through, unless a result column of the same name replaces them;
- an empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library imports this package.
"""
