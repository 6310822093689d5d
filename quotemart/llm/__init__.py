"""Operators that prepare a text corpus for training language models.

They share the warehouse's general helpers, but nothing in the warehouse depends on them.
"""
