"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; ``jobs`` applies each
one, with production settings, to the tables of a folder.

Operators read texts whole, however long. A row that comes twice is answered twice,
and alike. Columns that an operator was not told of are ignored or passed on, whatever their
names. Null texts count as empty unless an operator says otherwise.
"""
