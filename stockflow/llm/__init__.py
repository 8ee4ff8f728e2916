"""Preparation of language-model training data: one module per operation, each usable on its own.

Every operation takes a DataFrame and names its columns by argument, reads only those
columns, and returns only the columns its docstring lists; other columns never clash.
"""
