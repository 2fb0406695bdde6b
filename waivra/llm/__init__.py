"""Operators that turn crawled text into training data for language models.

Each module holds one operator with its own interface and a ``*_job`` function
taking (spark, folder) that applies it to the whole table it is made for.
"""
