"""Preparation of text and vector collections for language-model training.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to stored tables. Nothing outside this subpackage imports it.
"""
