"""Transformations from DataFrames to DataFrames; they compose with `DataFrame.transform`.

Most are lazy. Those that look for hot keys, check a size before a broadcast, iterate, or use an
intermediate result twice run jobs when they are called.
"""
