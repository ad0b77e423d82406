"""Operators that turn a crawled text corpus into training data.

Each module holds one operator with its own interface over DataFrames, and a
thin ``(spark, folder)`` job that applies it to the corpus tables
(``documents``, ``pages``, ``benchmark``) in that folder.
"""
