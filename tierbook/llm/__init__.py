"""Text corpus preparation for language model training: filtering, deduplication, classification and mixing.

Operators take a DataFrame of documents with `doc_id` and `text` columns and read only their documented columns.
Operators that return documents pass all other columns through, regardless of their names.
"""
