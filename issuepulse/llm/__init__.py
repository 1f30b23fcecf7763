"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on a DataFrame of documents, pages or vectors,
and the job that applies it to a folder of tables.
"""
