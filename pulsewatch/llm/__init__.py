"""Operators that prepare text corpora for training language models.

Each module holds one operator as ``DataFrame -> DataFrame`` functions; ``queries`` applies them, with
production settings, to a data folder. Nothing else in the library imports this package.
"""
