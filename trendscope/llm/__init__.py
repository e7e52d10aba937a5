"""Preparing text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame.  Unless its
docstring says otherwise: documents need an id and a text column, named by arguments;
other columns are ignored or passed through; a null text counts as an empty one; an
empty table gives an empty result.
"""
