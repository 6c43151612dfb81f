"""Preparation of text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame.  ``queries`` holds the ready-made jobs
over a folder of tables.
"""
