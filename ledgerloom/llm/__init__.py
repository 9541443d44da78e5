"""Preparing text corpora for language-model training.

One module per operation; each has functions over DataFrames and a query over
the standard tables. Every operation keeps whole texts and all rows.
"""
