"""Prepare a text corpus for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- null text is treated as empty, and texts are never truncated;
- null or duplicate ``doc_id`` values are passed through, and each row gets its own result;
- empty input produces an empty result with the usual schema;
- other columns, whatever their names, never affect a result. An operator that adds columns to its
  input overwrites those of the same name and keeps the rest.

Nothing else in the library imports this package.
"""
