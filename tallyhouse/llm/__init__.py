"""Text corpus preprocessing for language model training.

Document operators read the ``doc_id`` (integer) and ``text`` columns, treating invalid UTF-8 bytes
as U+FFFD. Every operator ignores columns that it does not reference, regardless of their names.
Nothing else in the library depends on this package.
"""
