"""Operators that prepare text for training language models: filter, score, mix and pack.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
reads only the columns it names, so other columns never conflict; treats null text as empty; never
truncates text; returns one output row per input row, including duplicates; and returns an empty
result for empty input.
"""
