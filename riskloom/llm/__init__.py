"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns; some also read
``lang`` or ``source``. They select their input columns by name, so extra columns never collide with
internal ones. Null text is always treated as an empty string. Nothing else in the library imports
this package.
"""
