"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column; some also read ``lang``
or ``source``. Other columns are ignored regardless of name, and operators that return documents pass them through
unchanged. Null text is treated as an empty string. Words are delimited by ASCII whitespace.
"""
