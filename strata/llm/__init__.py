"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames and a
thin job of the form ``(spark, tables_folder)`` over the tables ``documents``,
``pages``, ``labels`` and ``benchmark``.
"""
