"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its general interface; ``queries`` applies
them to whole tables.  Nothing outside this folder imports it.
"""
