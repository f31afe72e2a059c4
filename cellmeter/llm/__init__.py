"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``) or
web pages; :mod:`cellmeter.llm.queries` applies them to a folder of Parquet tables.
"""
