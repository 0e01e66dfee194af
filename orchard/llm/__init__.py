"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to a
whole table of a table folder. No other package of the library imports this one."""
