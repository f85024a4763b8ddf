"""Operators for building language-model training corpora.

Each module is one operator with its own interface: DataFrame in, DataFrame out. ``queries`` applies
them to the corpus tables (``documents``, ``labels``, ``embeddings``, ``pages``) with production
parameters. Operators select the columns they name and return new tables, so further columns of an
input never clash with theirs.
"""
