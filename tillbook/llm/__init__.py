"""Operators that prepare a text corpus for training language models.

Every operator takes and returns DataFrames. Unless documented otherwise, input columns are
preserved regardless of name, except that an output column replaces an input of the same name.
"""
