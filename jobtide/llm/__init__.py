"""Preparation of text for training language models.

Each module is one operation on a table of documents, pages or conversations;
``queries`` applies them to a dataset folder. Nothing else in the library
imports this package.
"""
