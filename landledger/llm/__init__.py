"""Text corpus preprocessing for language model training.

Every operator takes a table of documents with ``doc_id`` and ``text`` columns and handles edge
cases the same way: null text is treated as empty, a null id is a valid id, empty input produces
empty output, and an output column overwrites any input column with the same name.
"""
