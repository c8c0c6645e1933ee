"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames plus the job that applies it to
the corpus tables. Operators name the columns they need, ignore any others and
leave their inputs unchanged.
"""
