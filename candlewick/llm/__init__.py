"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over Spark DataFrames with its own interface.
``queries`` applies them to the stored tables ``documents``, ``labels``,
``benchmark`` and ``pages``.
"""
