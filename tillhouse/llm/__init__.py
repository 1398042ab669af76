"""Operators that prepare a text corpus for training language models.

Operators read ``doc_id`` and ``text`` from a documents table and ignore extra columns, regardless of their names;
operators that filter or rewrite the table pass those columns through. Null text is treated as empty. Ids may be null
or duplicated: a document is identified by the composite key (``doc_id``, ``text``).
"""
