"""Operators that turn a table of documents into training data for language models.

Text operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and long text is never truncated;
- every row is a document, even if its ``doc_id`` is null or not unique, so a repeated row is a duplicate document;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""
