"""Text corpus preprocessing for language model training: filtering, scoring, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise, an
operator reads no other columns, so extra columns cannot collide with its own, and it returns one row per input row.
``jobs`` applies the operators to a directory of tables.
"""
