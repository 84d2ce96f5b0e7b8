"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface; :mod:`.jobs` applies
them to the tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Nothing else in the library imports this package.
"""
