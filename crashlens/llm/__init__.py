"""Operators that turn a text corpus into training data.

Each module holds one operator with a general interface (DataFrames and
parameters in, a DataFrame out) and one function of (spark, folder) that runs
it over a whole table of the folder. The rest of the library does not depend
on this package.
"""
