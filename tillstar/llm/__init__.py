"""Operators that turn a text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Reporting operators read only the
columns they need, and filtering operators return every input column unchanged, so extra input
columns never collide with an operator's own. Nothing else in the library imports this package.
"""
