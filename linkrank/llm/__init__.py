"""Text corpus preparation for language model training.

The operators read a table with an integer ``doc_id`` and a string ``text``, and treat null text
as empty. Nothing else in the library depends on this package.
"""
