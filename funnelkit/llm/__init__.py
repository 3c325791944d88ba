"""Preparation of text corpora for training language models.

Every module holds one operator on a table of documents (``doc_id``, ``text``
and any further columns) and the job that applies it to a folder of tables.
Nothing else in the library imports this package.
"""
