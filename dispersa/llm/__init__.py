"""Operators for preparing language-model training data: token counts,
language identification, URL filtering, repeated-passage removal, subword
encoding, near-duplicate detection, line-frequency quality rules, sequence
packing, nearest-neighbour search and shard placement.

Operators take DataFrames and return DataFrames; ``reports`` applies each of
them to a folder of tables.  They read only the columns they are told to, so
further columns of a table never clash with theirs.
"""
