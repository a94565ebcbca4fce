"""Operators that prepare text corpora for training language models. No other part of the library imports them.

They read the ``doc_id`` and ``text`` columns of documents, or ``page_id``, ``url`` and ``html`` of pages. Other
columns never affect results, regardless of name; operators that return documents pass them through unchanged.
"""
