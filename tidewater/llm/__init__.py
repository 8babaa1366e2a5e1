"""Operators that prepare text corpora for language-model training.

Operators add columns of their own for a while; their names begin with two
underscores, and input columns are expected not to.
"""
